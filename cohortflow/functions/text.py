"""Folding of Latin text to plain ASCII.

The folds are those of the Unicode CLDR Latin-ASCII transliteration.  Its
implementation ships with Spark, so the table of changed characters is taken from
it once on the driver and applied with built-in expressions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Blocks with characters that the transliteration changes: Latin and its
# extensions, punctuation, currency, letter-like signs and fractions, operators,
# ideographic punctuation, ligatures, full-width forms.
FOLDED_BLOCKS = ((0xA0, 0x2FF), (0x1D00, 0x1DBF), (0x1E00, 0x1EFF), (0x2000, 0x218F), (0x2200, 0x22FF), (0x2C60, 0x2C7F), (0x3000, 0x303F), (0xA720, 0xA7FF), (0xFB00, 0xFB06), (0xFF00, 0xFFEF))


@lru_cache(maxsize=1)
def fold_table() -> tuple[dict[str, str], dict[str, str]]:
    """(single-character folds, multi-character folds)."""
    jvm = SparkSession.getActiveSession()._jvm
    transliterator = jvm.com.ibm.icu.text.Transliterator.getInstance("Latin-ASCII")
    characters = [chr(code) for low, high in FOLDED_BLOCKS for code in range(low, high + 1)]
    folded = transliterator.transliterate("\n".join(characters)).split("\n")
    changed = {a: b for a, b in zip(characters, folded) if a != b}
    return {a: b for a, b in changed.items() if len(b) == 1}, {a: b for a, b in changed.items() if len(b) > 1}


def fold_ascii(c: Column) -> Column:
    """Fold accented Latin letters and typographic signs to ASCII and drop the
    combining accents of Latin letters.  Case is kept; other characters stay."""
    single, multi = fold_table()
    keys = "".join(single)
    c = F.translate(c, keys, "".join(single.values()))
    spelled = F.create_map(*[F.lit(x) for pair in multi.items() for x in pair])
    letters = F.transform(F.split(c, ""), lambda x: F.coalesce(spelled[x], x))
    c = F.when(c.rlike("[" + "".join(multi) + "]"), F.array_join(letters, "")).otherwise(c)
    return F.regexp_replace(c, r"([A-Za-z])[\x{0300}-\x{036F}]+", "$1")
