"""Intermediate tables in the shared work folder.

A staged table cuts the lineage of long computations with files that every
executor can read, so a lost executor costs only its running tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import work_dir


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class Staging:
    """Writes intermediate tables into a folder of its own; ``drop`` deletes
    one of them once nothing reads it any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, "staging", f"{name}-{uuid.uuid4().hex}")
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return it read back."""
        path = f"{self.root}/{len(self._written)}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this object wrote."""
        delete_folder(self.spark, next(path for table, path in self._written if table is stored))

    def drop_all(self) -> None:
        """Delete every table that this object wrote."""
        for _, path in self._written:
            delete_folder(self.spark, path)
