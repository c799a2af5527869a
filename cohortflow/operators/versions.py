"""Latest version of each form row, and merging a newer export into a stored
latest-version table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.parts import listed_parts, read_parts, replace_parts
from cohortflow.sources.staging import Staging

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
PART_COLUMNS = ("_parts", "_part")  # how many parts a stored table has, and which one a row is in
MIN_PARTS = 8
ROWS_PER_PART = 5_000_000


def latest_versions(df: DataFrame, key: str = "id", version: str = "updated_datetime") -> DataFrame:
    """One row per key: the row with the greatest version timestamp.

    ``max_by`` is a partial aggregate, so repeated copies and superseded
    versions collapse inside each task before the shuffle, and a key repeated
    millions of times costs one small state per task.  Rows that tie on the
    version are copies, so either is the answer.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    latest = df.groupBy(key).agg(F.max_by(packed, _order(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def _order(version: str) -> Column:
    """What versions are compared by: the time, then the text for times that cannot be read."""
    return F.struct(F.try_to_timestamp(F.col(version), F.lit(TIMESTAMP_FORMAT)), F.col(version))


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of a stored latest-version table."""
    return read_parts(spark, folder).drop(*PART_COLUMNS)


def _write_parts(df: DataFrame, folder: str, stale: Callable[[str], bool] = lambda part: False) -> None:
    def write(path: str) -> None:
        df.repartition(*PART_COLUMNS).write.partitionBy(*PART_COLUMNS).parquet(path)

    replace_parts(df.sparkSession, folder, df.schema, len(PART_COLUMNS), write, stale)


def _divided(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``df`` with the part of the table that each row belongs to, by a hash of its key."""
    return df.withColumns({"_parts": F.lit(parts), "_part": F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")})


def store_snapshot(
    snapshot: DataFrame, folder: str, key: str = "id", version: str = "updated_datetime", parts: int | None = None
) -> None:
    """Store the latest versions of an export; it becomes the current table.  The table
    is divided into ``parts`` by a hash of the key, by default one for every
    ``ROWS_PER_PART`` rows and at least ``MIN_PARTS``."""
    parts = parts or max(MIN_PARTS, snapshot.count() // ROWS_PER_PART)
    _write_parts(_divided(latest_versions(snapshot, key, version), key, parts), folder, stale=lambda part: True)


def merge_delta(spark: SparkSession, folder: str, delta: DataFrame, key: str = "id", version: str = "updated_datetime") -> DataFrame:
    """Upsert ``delta`` by key into the stored table and return the new state.

    Unseen keys are inserted; a stored row is replaced only by a strictly newer
    version.  The delta is first compared with the stored keys and versions alone.  Only
    the parts of the table that hold a changed key are then written anew, so a
    small delta costs little and a repeated merge writes nothing.
    """
    stored = read_parts(spark, folder)
    parts = next((int(name.split("/")[0].split("=")[1]) for name in listed_parts(spark, folder)[1]), MIN_PARTS)
    staging = Staging(spark, "merge")
    newest = latest_versions(delta.select(*[c for c in stored.columns if c not in PART_COLUMNS]), key, version)
    known = stored.select(F.col(key).alias("_key"), _order(version).alias("_order"))
    no_news = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_order") >= _order(version))
    changed = staging.write(_divided(newest.join(known, no_news, "left_anti"), key, parts))
    touched = [r["_part"] for r in changed.select("_part").distinct().collect()]  # at most one row a part
    if touched:
        replaced = changed.select(F.col(key).alias("_key"))
        kept = stored.where(F.col("_part").isin(touched)).join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
        _write_parts(kept.unionByName(changed), folder)
    staging.drop_all()
    return read_current(spark, folder)
