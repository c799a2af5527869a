"""Alerts for patients who were assessed but had no nutrition visit in time.

Without a recent nutrition visit, a patient's feeding-tube status and score go stale.
The stream keeps, for every patient, the first assessment that no nutrition visit has
followed.  Whether it is overdue depends on the day the table is read, so an
alert appears on its day even if no row has arrived since.  A late visit that settles or
changes an assessment corrects the patient's row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.streaming.timeline import read_changes, start_changes


def waiting_assessments(functional: DataFrame, nutrition: DataFrame) -> DataFrame:
    """``pid, waiting_since``: each patient's earliest assessment later than the latest
    nutrition visit, NULL if there is none.  Rows without a patient or a date don't count.

    Works on tables and on streams.  A patient's state is one date for nutrition and the set
    of assessment dates, at most one a day however many rows arrive.
    """
    day = F.col("fecha_visita")
    assessed = functional.select("pid", day.alias("assessed"), F.lit(None).cast("date").alias("fed"))
    fed = nutrition.select("pid", F.lit(None).cast("date").alias("assessed"), day.alias("fed"))
    dated = assessed.unionByName(fed).where(F.col("pid").isNotNull() & F.coalesce("assessed", "fed").isNotNull())
    visits = dated.groupBy("pid").agg(F.collect_set("assessed").alias("days"), F.max("fed").alias("last"))
    open_days = F.filter("days", lambda d: F.col("last").isNull() | (d > F.col("last")))
    return visits.select("pid", F.array_min(open_days).alias("waiting_since"))


def start_waiting(
    functional: DataFrame, nutrition: DataFrame, changes: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the waiting assessments of cleaned visit streams current in ``changes``."""
    return start_changes(waiting_assessments(functional, nutrition), changes, checkpoint, available_now)


def read_waiting(spark: SparkSession, changes: str) -> DataFrame:
    """The table that :func:`start_waiting` keeps."""
    return read_changes(spark, changes, "waiting_since date")


def overdue(waiting: DataFrame, patients: DataFrame, today: dt.date, days: int = 90) -> DataFrame:
    """``pid, waiting_since, due_date`` of living patients whose nutrition visit was due
    before ``today``.  Patients count as living unless any of their registrations tells of
    their death; those without a registration do too."""
    dead = patients.where(F.col("exitus") | F.col("fecha_exitus").isNotNull()).select("pid")
    due = waiting.withColumn("due_date", F.date_add("waiting_since", days)).where(F.col("due_date") < F.lit(today))
    return due.join(dead, "pid", "left_anti").select("pid", "waiting_since", "due_date")
