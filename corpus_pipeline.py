"""The corpus pipeline: from raw documents to token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables of
labels and benchmark items, and returns what it keeps.  All but the last keep the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import queries as Q
from cohortflow.llm.decontaminate import without_contamination
from cohortflow.llm.mixing import mixed
from cohortflow.llm.quality import keep_good
from cohortflow.llm.simhash import keep_one_of_each_group
from cohortflow.llm.token_files import read_token_files, write_token_files
from cohortflow.sources.staging import Staging


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, Q.read(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_contamination(docs, Q.read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, repeated where their languages are short of their weight."""
    return mixed(docs, Q.language_mixture(docs))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus, listed by document."""
    return read_token_files(write_token_files(docs, Q.vocabulary(Q.WORD_VOCABULARY).decode(), end_id=1))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written before the next reads."""
    staging = Staging(spark, "corpus")
    docs = Q.read(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        kept = staging.write(stage(spark, docs, sf_dir))
        if n:
            staging.drop(docs)
        docs = kept
    return docs
