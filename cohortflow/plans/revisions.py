"""The registry as it stood on earlier days, and what changed in its reports.

A stored row counts from its own edit to the next edit of the same form; a correction
counts from the time it was noted.  So every row is valid for a span of time with one
set of corrections, and any earlier state is the rows whose span holds that moment.
All states are read off in one pass over the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.plans import registry as R

SPAN = ("since", "until")  # text like the forms' own times; without an end the row still counts


def version_spans(df: DataFrame, key: str = "id") -> DataFrame:
    """``df`` with the span in which each stored version of a form counts: from its
    edit to the next one.  The first version counts from the form's entry on.
    Copies of a version have an empty span, but for one."""
    versions = Window.partitionBy(key).orderBy("updated_datetime")
    first = F.row_number().over(versions) == 1
    since = F.when(first, F.least("created_datetime", "updated_datetime")).otherwise(F.col("updated_datetime"))
    return df.select("*", since.alias("since"), F.lead("updated_datetime").over(versions).alias("until"))


def correct_over_time(df: DataFrame, patches: DataFrame, columns: Mapping[str, str], key: str = "id") -> DataFrame:
    """Apply the corrections of each row from the time they were noted.

    ``columns`` are the cells that can be corrected, by their name in ``patches``.  A
    row with corrections is cut into a row for each span between two of them; all
    others stay as they are.  Of two corrections of a cell the later one counts."""
    noted = F.date_format("noted_at", "yyyy-MM-dd HH:mm:ss").alias("noted")
    relevant = patches.where(F.col("column_name").isin(*columns)).select("row_id", F.struct("noted_at", "patch_id", noted, "column_name", "value").alias("patch"))
    per_row = relevant.groupBy("row_id").agg(F.sort_array(F.collect_set("patch")).alias("_patches"))
    joined = df.join(per_row, df[key] == per_row["row_id"], "left").drop("row_id")
    inside = F.filter("_patches.noted", lambda t: (t > F.col("since")) & (F.col("until").isNull() | (t < F.col("until"))))
    starts = F.array_sort(F.array_distinct(F.concat(F.array("since"), F.coalesce(inside, F.array().cast("array<string>")))))
    spans = F.transform(starts, lambda s, n: F.struct(s.alias("since"), F.coalesce(F.get(starts, n + 1), F.col("until")).alias("until")))
    cut = joined.withColumn("_span", F.explode(spans)).withColumns({c: F.col(f"_span.{c}") for c in SPAN})

    def corrected(name: str, column: str) -> Column:
        known = F.filter("_patches", lambda p: (p["column_name"] == name) & (p["noted"] <= F.col("since")))
        latest = F.try_element_at(known, F.lit(-1))
        return F.when(latest.isNotNull(), latest["value"]).otherwise(F.col(column))

    return cut.withColumns({column: corrected(name, column) for name, column in columns.items()}).drop("_patches", "_span")


def dated_visits(functional: DataFrame, respiratory: DataFrame, nutrition: DataFrame, patches: DataFrame) -> DataFrame:
    """``pid, fecha_visita, since, until`` for every dated visit that the timeline has
    or once had, from the raw visit tables."""

    def corrected(raw: DataFrame, table: str, date: str) -> DataFrame:
        keyed = version_spans(raw).where(F.col("pid").isNotNull() & F.col(date).isNotNull())
        return correct_over_time(keyed, patches.where(F.col("table_name") == table), {"pid": "pid", "fecha_visita": date})

    tables = [
        R.clean_functional(version_spans(functional)),
        R.clean_respiratory(corrected(respiratory, "fun_res", "fecha_visita_fun_res")),
        R.clean_nutrition(corrected(nutrition, "datos_antro", "fecha_visita_datos_antro")),
    ]
    first, *others = [t.select("pid", "fecha_visita", *SPAN).where("pid IS NOT NULL AND fecha_visita IS NOT NULL") for t in tables]
    return first.unionByName(others[0]).unionByName(others[1])


def report_revisions(visits: DataFrame, exported: Mapping[int, dt.datetime]) -> DataFrame:
    """``year, pid, change, first_then, first_now``: patients that a yearly first-visit
    report has gained or lost since its export.

    ``visits`` are :func:`dated_visits`, ``exported`` the moment of each year's export."""

    def first_at(moment: dt.datetime | None) -> Column:
        at = F.lit(None if moment is None else moment.strftime("%Y-%m-%d %H:%M:%S"))
        counts = F.col("until").isNull() if moment is None else (F.col("since") <= at) & (F.col("until").isNull() | (F.col("until") > at))
        return F.min(F.when(counts, F.col("fecha_visita")))

    years: Sequence[int] = sorted(exported)
    firsts = visits.groupBy("pid").agg(first_at(None).alias("now"), *[first_at(exported[y]).alias(f"then_{y}") for y in years])
    reports = [F.struct(F.lit(y).alias("year"), F.col(f"then_{y}").alias("first_then"), F.col("now").alias("first_now")) for y in years]
    rows = firsts.select("pid", F.inline(F.array(*reports)))
    then, now = (F.coalesce(F.year(c) == F.col("year"), F.lit(False)) for c in ("first_then", "first_now"))
    change = F.when(now & ~then, F.lit("added")).when(then & ~now, F.lit("removed"))
    return rows.select("year", "pid", change.alias("change"), "first_then", "first_now").where("change IS NOT NULL")
