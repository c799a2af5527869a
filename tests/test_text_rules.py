"""Keyword and gene-note rules against a plain Python version over the whole
genetics-notes column, and the all-years cohort reports against single years."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from cohortflow.plans import jobs

WORD = r"[\p{L}\p{Nd}_]"


def has(text, word):
    if text is None:
        return None
    return regex.search(rf"(?<!{WORD})(?:{word})(?!{WORD})", text, flags=regex.IGNORECASE) is not None


def atxn2(text):
    if text is None or text in ("-", "NS/NC"):
        return None
    parts = text.split("@", 2)
    if any(has(p, "ATXN2") and has(p, "NORMAL") for p in parts):
        return "Normal"
    if any(has(p, "ATXN2") and has(p, "INTERMEDI[AO]?") for p in parts):
        return "Alterado"
    return None


def kennedy(text):
    if text is None or text in ("-", "NS/NC"):
        return None
    if has(text, "KENNEDY") and has(text, "NORMAL"):
        return "Normal"
    if has(text, "KENNEDY") and has(text, "POSITIVO"):
        return "Alterado"
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def notes(request, data_root):
    folder = str(data_root / request.param)
    table = pq.read_table(f"{folder}/datos_clinicos.parquet", columns=["id", "estudio_genetico_otro"]).to_pylist()
    return folder, table


def test_keywords(spark, notes):
    folder, rows = notes
    words = {"has_atxn2": "ATXN2", "has_kennedy": "KENNEDY", "has_normal": "NORMAL", "has_intermediate": "INTERMEDI[AO]?", "has_positive": "POSITIVO"}
    want = Counter(tuple([r["id"]] + [has(r["estudio_genetico_otro"], w) for w in words.values()]) for r in rows)
    got = Counter(map(tuple, jobs.classify_keywords(spark, folder).collect()))
    assert got == want


def test_gene_results(spark, notes):
    folder, rows = notes
    assert Counter(map(tuple, jobs.gene_atxn2(spark, folder).collect())) == Counter((r["id"], atxn2(r["estudio_genetico_otro"])) for r in rows)
    assert Counter(map(tuple, jobs.gene_kennedy(spark, folder).collect())) == Counter((r["id"], kennedy(r["estudio_genetico_otro"])) for r in rows)
