"""Row filters, keyed corrections and sorting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.cleaning import recode


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is NULL (stored NULL only; markers and
    unparseable text are cleaned later and their rows stay)."""
    return df.dropna(how="any", subset=list(cols))


def drop_empty_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where every chosen column is NULL."""
    return df.dropna(how="all", subset=list(cols))


def in_year(c: Column | str, year: int) -> Column:
    """TRUE for dates in the calendar year.  A range (not ``year(c) = y``) so
    that the predicate can reach a Parquet scan of a stored date column."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def filter_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Keep rows whose date falls in the year; NULL dates go."""
    return df.where(in_year(col, year))


def unmatched_corrections(df: DataFrame, patches: DataFrame, key: str = "id", columns: Sequence[str] | None = None) -> DataFrame:
    """Corrections that cannot apply to ``df``, with their ``problem``: no row
    has the ``row_id``, or the column is not among ``columns``.

    Only ids that some correction names are made distinct, so the table is
    scanned once and not shuffled."""
    named = patches.select(F.col("row_id").alias(key)).distinct()
    found = df.select(key).join(named, key, "left_semi").distinct().withColumnRenamed(key, "row_id").withColumn("_found", F.lit(True))
    unknown_column = ~F.col("column_name").isin(*(columns or df.columns))
    problem = F.when(F.col("_found").isNull(), F.lit("unknown row")).when(unknown_column, F.lit("unknown column"))
    return patches.join(found, "row_id", "left").withColumn("problem", problem).where("problem IS NOT NULL").select(*patches.columns, "problem")


def _refuse(rows: DataFrame, what: str) -> None:
    if found := rows.limit(20).collect():
        raise ValueError(f"{what}: {[r.asDict() for r in found]}")


def patch_rows(
    df: DataFrame,
    patches: DataFrame,
    key: str = "id",
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite cells by row key from a ``(row_id, column_name, value,
    noted_at, patch_id)`` correction table; a NULL value sets NULL.

    All corrections of a row are folded into one map, so one left join
    applies every patch (the correction table is small and is broadcast when
    its estimated size allows).  Corrections naming an unknown row or a
    column outside ``columns`` change nothing; when one cell is corrected
    twice the latest ``noted_at`` wins.  With ``strict`` any correction that
    cannot apply raises an error instead.
    """
    columns = list(columns or [c for c in df.columns if c != key])
    if strict:
        _refuse(unmatched_corrections(df, patches, key, columns), "corrections that cannot apply")
    latest = (
        patches.where(F.col("column_name").isin(*columns))
        .groupBy("row_id", "column_name")
        .agg(F.max(F.struct("noted_at", "patch_id", "value")).getField("value").alias("value"))
    )
    per_row = latest.groupBy("row_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("_patch")
    )
    joined = df.join(per_row, df[key] == per_row["row_id"], "left").drop("row_id")
    patched = joined.withColumns(
        {
            c: F.when(F.map_contains_key("_patch", F.lit(c)), F.col("_patch")[c]).otherwise(F.col(c))
            for c in columns
        }
    )
    return patched.drop("_patch")


def delete_rows(df: DataFrame, keys: DataFrame, key: str, strict: bool = False) -> DataFrame:
    """Remove every row whose key equals a listed key (exact comparison).  With
    ``strict`` a key that no row has raises an error."""
    listed = keys.select(F.col(key).alias("_key")).distinct()
    if strict:
        _refuse(listed.join(df.select(F.col(key).alias("_key")), "_key", "left_anti"), "no row has these keys")
    return df.join(listed, df[key] == listed["_key"], "left_anti")


def replace_values(df: DataFrame, cols: Sequence[str], mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact literals in the chosen columns."""
    return df.withColumns({c: recode(c, mapping) for c in cols})


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs last on every key."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
