"""Small document tables with the rows that break careless code."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_ string, score string, kept string, fingerprint string, rate string"


def documents(spark, texts: list[str | None]):
    """Documents 0, 1, ... with columns whose names clash with results, the last
    row repeated."""
    rows = [(n, t, None if n % 5 == 0 else "en", None, None, "x", "x", "x", "x", "x") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "\x00 é🙂 <|endoftext|>", "long " * 30_000, "tie tie tie tie tie", "tie tie tie tie tie"]
