"""How the words of a source differ from its language and from other sources.

Equal texts of a language are collapsed first: each is kept once, with the number of
documents it stands for in every source, and cut into words once.  Its words then add
to the counts of all these sources with those numbers as weights.

A word's probability is smoothed, so that words a source never uses have one too, and
scaled to a whole number: ``p = 1 + floor(SCALE * (count + 1) / (words + vocabulary))``.
Two distributions differ in a word by ``floor((p - q)^2 / q)``.  All arithmetic is exact.

For a pair of sources this is summed over the vocabulary of the language.  Most words
occur in few sources.  So the sum starts from a vocabulary that neither source uses,
corrects it for the words of either, from counts of equal probabilities, and last for
the words of both.  Only these last corrections look at single words, and only at the
sources that have them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging

SCALE = 1_000_000_000
MIN_DOCS = 3
TOP_TERMS = 200
# Letters are A-Z, lower-cased, and everything beyond ASCII; the rest separates words.
WORD_BYTES = np.array([c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def words(texts: pa.StringArray) -> pa.ListArray:
    """The words of each text, and empty strings where separators come first or last."""
    whole = pa.concat_arrays([texts])
    _, offsets, data = whole.buffers()
    data = WORD_BYTES[np.frombuffer(data or b"", np.uint8)]
    return pc.ascii_split_whitespace(type(whole).from_buffers(len(whole), offsets, pa.py_buffer(data), offset=whole.offset))


def word_counts(docs: DataFrame) -> DataFrame:
    """``docs(lang, source, text)`` -> ``(lang, source, term, count, docs)``, not yet
    added up over tasks.

    A text has at most as many source entries as its language has sources."""
    keyed = docs.select("*", *[F.xxhash64(F.lit(n), "lang", "text").alias(f"key{n}") for n in (1, 2)])
    key = ["key1", "key2"]
    copies = keyed.groupBy(*key, "source").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    texts = keyed.select(*key, "lang", "text").dropDuplicates(key).join(copies, key).select("lang", "text", "sources.source", "sources.n")

    return texts.mapInArrow(count_words, "lang string, source string, term string, count long, docs long")


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct texts with their sources and weights -> the counts of each batch."""
    for batch in batches:
        lists = words(batch.column("text"))
        terms = lists.flatten().dictionary_encode()
        text, term = pc.list_parent_indices(lists).to_numpy(), terms.indices.to_numpy()
        # how often each text has each of its terms
        in_text, times = np.unique(text.astype(np.int64) * len(terms.dictionary) + term, return_counts=True)
        text, term = np.divmod(in_text, max(1, len(terms.dictionary)))

        lang, source = (c.dictionary_encode() for c in (batch.column("lang"), batch.column("source").flatten()))
        sources = pc.list_value_length(batch.column("source")).to_numpy()
        first = np.cumsum(sources) - sources
        entry = np.repeat(np.arange(len(text)), sources[text])
        place = first[text[entry]] + np.arange(len(entry)) - np.repeat(np.cumsum(sources[text]) - sources[text], sources[text])
        weight = batch.column("n").flatten().to_numpy()[place]
        group = lang.indices.to_numpy()[text[entry]].astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()[place]
        keys, at = np.unique(group * len(terms.dictionary) + term[entry], return_inverse=True)
        count, docs = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        np.add.at(count, at, times[entry] * weight)
        np.add.at(docs, at, weight)
        group, term = np.divmod(keys, max(1, len(terms.dictionary)))
        named = [d.take(pa.array(codes)) for d, codes in ((lang.dictionary, group // max(1, len(source.dictionary))), (source.dictionary, group % max(1, len(source.dictionary))), (terms.dictionary, term))]
        found = pa.RecordBatch.from_arrays([*named, pa.array(count), pa.array(docs)], ["lang", "source", "term", "count", "docs"])
        yield found.filter(pc.not_equal(found.column("term"), ""))


def probability(count: Column, words: Column | str, vocabulary: Column | str) -> Column:
    """The scaled probability, 1 if there are no words at all.  Counts whose product
    with the scale exceeds a long are divided as decimals, which is slower."""
    total = F.col(words) + F.col(vocabulary)
    exact = F.call_function("div", (count + 1).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)"), total.cast("decimal(20,0)"))
    scaled = F.when(count + 1 < (1 << 63) // SCALE, F.call_function("div", (count + 1) * F.lit(SCALE), total)).otherwise(exact)
    return F.when(total > 0, 1 + scaled).otherwise(1).cast("long")


def difference(p: Column | str, q: Column | str) -> Column:
    p, q = F.col(p) if isinstance(p, str) else p, F.col(q) if isinstance(q, str) else q
    return F.call_function("div", (p - q) * (p - q), q)


def shared_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Corrections for words that both sources have, summed for each pair of sources.

    ``(lang, source, p, p0)`` with one row per word and a list entry for each source
    that has it; ``p0`` is that source's probability of a word it never uses.  Holds a
    number for each pair of sources, as many as the result has rows."""
    places: dict[str, dict[str, int]] = defaultdict(dict)
    sums: dict[str, np.ndarray] = {}
    f = lambda p, q: (p - q) ** 2 // q
    for batch in batches:
        batch["n"] = batch["source"].map(len)
        for (lang, k), rows in batch[batch["n"] > 1].groupby(["lang", "n"]):
            known = places[lang]
            names = np.concatenate(rows["source"].to_list())
            at = np.array([known.setdefault(s, len(known)) for s in names]).reshape(-1, k)
            total = np.zeros((len(known), len(known)), np.int64)
            if lang in sums:
                total[: len(sums[lang]), : len(sums[lang])] = sums[lang]
            sums[lang] = total
            p, p0 = (np.concatenate(rows[c].to_list()).reshape(-1, k) for c in ("p", "p0"))
            for i in range(k):
                a, a0 = p[:, i : i + 1], p0[:, i : i + 1]
                np.add.at(total, (at[:, i : i + 1], at), f(a, p) - f(a, p0) - f(a0, p) + f(a0, p0))
    for lang, total in sums.items():
        names = np.array(list(places[lang]), object)
        a, b = np.nonzero(total)
        yield pd.DataFrame({"lang": lang, "source": names[a], "item": names[b], "value": total[a, b]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``docs(text, lang, source)`` -> ``(lang, source, part, item, value, rank)``.

    Part ``pair`` compares each source with every other source of its language, over
    all words that are in at least ``min_docs`` documents of the language.  Part
    ``term`` lists the ``top_terms`` words by which a source exceeds its language most.
    Ranks go by falling value, then by item.  NULL texts, languages and sources count
    as empty; a source without words is compared like any other.  Repeated rows are
    documents of their own, and other columns are not read.
    """
    staging = Staging(docs.sparkSession, "divergence")
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = staging.write(word_counts(filled).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    totals = counts.groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("sources"))
    kept = staging.write(totals.where(F.col("docs") >= min_docs).drop("docs"))
    terms = staging.write(counts.drop("docs").join(kept, ["lang", "term"]))

    # one row per language, and one per language and source
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("all").alias("lang_words"))
    sizes = terms.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    sources = filled.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    sources = staging.write(sources.withColumn("p0", probability(F.lit(0), "words", "vocabulary")))

    p, q = probability(F.col("count"), "words", "vocabulary"), probability(F.col("all"), "lang_words", "vocabulary")
    rated = staging.write(terms.join(sources, ["lang", "source"]).select("lang", "source", "term", "sources", p.alias("p"), q.alias("q"), "p0"))
    usual = rated.where("p > q")
    in_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = usual.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value"))
    top = top.withColumn("rank", F.row_number().over(in_source)).where(F.col("rank") <= top_terms)

    others = sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    unused = sources.join(others, "lang").where("source != item").select("lang", "source", "item", (F.col("vocabulary") * difference("p0", "q0")).alias("value"))
    alike = rated.groupBy("lang", "source", "p", "p0").agg(F.count(F.lit(1)).alias("n")).join(others, "lang").where("source != item")
    used = [
        alike.select("lang", "source", "item", (F.col("n") * (difference("p", "q0") - difference("p0", "q0"))).alias("value")),
        alike.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("n") * (difference("q0", "p") - difference("q0", "p0"))).alias("value")),
    ]
    by_term = rated.where("sources > 1").groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("s")).select("lang", "s.source", "s.p", "s.p0")
    both = by_term.mapInPandas(shared_words, "lang string, source string, item string, value long").where("source != item")
    sums = unused.unionByName(used[0]).unionByName(used[1]).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(in_source).alias("rank"))
    return pairs.unionByName(top)
