"""Report and table sinks.

Reports are headed CSV file sets written in sorted order: ``orderBy`` range-
partitions the rows, so part files are in order and each is sorted, and the
write runs in parallel.  Reading a report back recovers each row's place from
the part file name, the split offset and the read order within a split, with
the running row count of the earlier splits (no global window over rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# CSV settings that keep text exact: no trimming; NULL is written as an empty
# field and '' as a quoted empty field, and reading tells the two apart.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV report with the settings it was written with."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def _sorted(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])


def write_report(df: DataFrame, path: str, order_by: Sequence[str], fmt: str = "csv", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` ordered by ``order_by`` (NULLs last) with column headers,
    replacing earlier output.  With ``partition_by``, one folder per value and
    (with dynamic partition overwrite) only the written values are replaced."""
    writer = _sorted(df, list(partition_by) + list(order_by)).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)


def write_table(df: DataFrame, path: str, order_by: Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """Write a derived table (Parquet by default), replacing earlier output;
    ``order_by`` sorts it, NULLs last."""
    out = _sorted(df, order_by) if order_by else df
    out.write.mode("overwrite").format(fmt).save(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV report back with ``position``, the 1-based place of
    each row in the written order."""
    rows = (
        read_csv_report(spark, path, schema)
        .select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    split = Window.partitionBy("_file", "_block").orderBy("_seq")
    rows = rows.withColumn("_n", F.row_number().over(split))
    # One row per file split: bounded by the report's size over the split
    # size, so the running offsets are computed on the driver.
    sizes = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_size")).orderBy("_file", "_block").collect()
    running, table = 0, []
    for r in sizes:
        table.append((r["_file"], r["_block"], running))
        running += r["_size"]
    offsets = spark.createDataFrame(table, "_file string, _block long, _offset long")
    out = rows.join(F.broadcast(offsets), ["_file", "_block"])
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_n")).cast("long").alias("position")
    return out.select(position, *[F.col(f.name) for f in schema.fields])
