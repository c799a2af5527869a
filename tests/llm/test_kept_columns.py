"""Input columns with the names of temporary ones, and markup that once lost text."""

from __future__ import annotations

import random
import time

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortflow.llm.decontaminate import contaminated_documents
from cohortflow.llm.mixing import fit_mixture, mixed
from cohortflow.llm.pages import counted_subtrees, main_text, page_texts
from cohortflow.llm.simhash import keep_one_of_each_group, simhash

CLASHING = ("_row", "row", "_mix", "mix", "_host", "host", "page", "_page", "templates")


def test_columns_named_like_temporary_ones_come_back(spark):
    docs = spark.range(6).select(F.col("id").alias("doc_id"), F.expr("concat('some words ', id DIV 2, ' here')").alias("text"), F.lit("en").alias("lang"), *[F.col("id").alias(n) for n in CLASHING])
    kept = keep_one_of_each_group(docs).collect()
    again = mixed(docs, fit_mixture(docs, docs.withColumnRenamed("lang", "domain"), {"en": 1.0})).collect()
    pages = page_texts(docs.withColumnsRenamed({"text": "html"}).withColumn("url", F.lit("https://a.example/"))).collect()
    assert len(again) == len(pages) == 6 and [r.doc_id for r in kept] == [r.doc_id for r in kept if r.doc_id % 2 == 0]
    assert all(row[n] == row["doc_id"] for row in [*kept, *again, *pages] for n in CLASHING)


def test_items_without_an_id_are_found(spark):
    item = "one two three four five six seven eight nine"
    benchmark = spark.createDataFrame([(None, item), (None, None), (1, item), (2, "other")], "item_id long, text string")
    found = contaminated_documents(spark.createDataFrame([(5, f"before {item} after")], "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id or 0) for r in found.collect()) == [(5, 0), (5, 1)]


def test_fingerprints_equal_counting_bits():
    rng = random.Random(1)
    for n in (1, 3, 4, 5, 90):
        words = rng.choices(["A", "b", "Ñu", "é x"], k=n)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, n - 3))]
        hashes = [xxhash.xxh64_intdigest(s.replace("A", "a").encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash("\n ".join(words)) == bits
    assert simhash(None) == simhash(" \t") == 0


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>A <a title='it's'>link</a> text</p><p>More</p><p>Don't go</p>", "A link text\n\nMore\n\nDon't go"),
        ('<p>x <a href=x title="a"b">y</a></p>', "x y"),
        ("<!--><p>seen</p><!-- a --><p>too</p><!--->!", "seen\n\ntoo\n\n!"),
        ('<p><a href=x?a="b>c</a> d</p>', "c d"),
        ("<p><a title='1 > 0'>b</a> <style-x>c</style-x></p>", "b c"),
        ("<table><tr><td>a<tr><td>b<td>c</table>", "a\n\nb c"),
    ],
)
def test_a_quote_opens_a_value_only_after_an_equals_sign(html, text):
    assert main_text(f"<body>{html}</body>") == text


@pytest.mark.parametrize("part", ['<a "', "<span>", "<tr><td>x", "<!--", "<a b='", "<script "])
def test_long_broken_pages_take_time_in_proportion(part):
    started = time.perf_counter()
    main_text(part * 60_000)
    counted_subtrees(part * 60_000)
    assert time.perf_counter() - started < 30
