"""Runnable jobs over the text tables: each takes the session and the folder
that holds them and returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import decontaminate, divergence, embeddings, licenses, mixing, pages, quality, simhash, token_counts, token_files, toxicity
from cohortflow.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
LANGUAGE_WEIGHTS = {"en": 0.52, "fr": 0.16, "de": 0.16, "es": 0.16}  # shares of all words


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, which tasks get with their code; the folder
    defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, written to flat files and read back."""
    files = token_files.write_token_files(read(spark, root, "documents"), vocabulary(WORD_VOCABULARY, tokenizers).decode(), end_id=1)
    return token_files.read_token_files(files)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return token_counts.document_token_counts(read(spark, root, "documents"), vocabulary(PIECE_VOCABULARY, tokenizers), CONTEXT_TOKENS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and quality verdict of every document."""
    found = quality.document_quality(read(spark, root, "documents"), read(spark, root, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document.  A third of the ids, by checksum, is
    held out from learning to measure the accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.document_toxicity(read(spark, root, "documents"), read(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the best matching place."""
    return decontaminate.contaminated_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))


def language_mixture(docs: DataFrame) -> mixing.Mixture | None:
    """Rates that bring the corpus to ``LANGUAGE_WEIGHTS``.  Texts with a known
    language teach the classifier; mixed texts count for each of theirs."""
    return mixing.fit_mixture(docs, docs.withColumnRenamed("lang", "domain"), LANGUAGE_WEIGHTS)


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that languages reach their weights."""
    docs = read(spark, root, "documents")
    return mixing.document_rates(docs, language_mixture(docs)).select("doc_id", "_mix.*")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_notices(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return pages.page_texts(read(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return embeddings.linked_vectors(read(spark, root, "embeddings"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the words of each source differ from its language and other sources."""
    return divergence.source_divergence(read(spark, root, "documents"))
