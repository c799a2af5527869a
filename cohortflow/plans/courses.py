"""Patients whose function changed alike in their first year."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.nearest import nearest_neighbours

COURSE_DAYS = (0, 91, 182, 273, 364)
NEIGHBOURS = 10


def first_year_courses(scored: DataFrame) -> DataFrame:
    """``pid, course``: the ALSFRS-R total on each of ``COURSE_DAYS`` after a
    patient's first scored day, read off straight lines between neighbouring days.

    Patients scored over less than a year are left out.  Different totals of one day
    count as their mean."""
    totals = scored.select("pid", "fecha_visita", "alsfrs_total").dropna().distinct()
    days = totals.groupBy("pid", "fecha_visita").agg(F.avg("alsfrs_total").alias("total"))
    patient = Window.partitionBy("pid").orderBy("fecha_visita")
    timed = days.select("pid", "total", F.date_diff("fecha_visita", F.min("fecha_visita").over(patient)).alias("day"))
    in_order = Window.partitionBy("pid").orderBy("day")
    lines = timed.select("*", F.lead("day").over(in_order).alias("next_day"), F.lead("total").over(in_order).alias("next_total"))

    def read_off(day: int) -> Column:
        share = (day - F.col("day")) / (F.col("next_day") - F.col("day"))
        between = F.when((F.col("day") < day) & (F.col("next_day") > day), F.col("total") + (F.col("next_total") - F.col("total")) * share)
        return F.max(F.when(F.col("day") == day, F.col("total")).otherwise(between))

    courses = lines.groupBy("pid").agg(F.max("day").alias("last"), F.array(*[read_off(d) for d in COURSE_DAYS]).alias("course"))
    return courses.where(F.col("last") >= COURSE_DAYS[-1]).select("pid", "course")


def similar_courses(scored: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``pid, rank, neighbour, distance``: for each patient the ``k`` others with the
    most similar first year, nearest first.  The distance is the root of the mean
    squared difference of their totals."""
    near = nearest_neighbours(first_year_courses(scored).select(F.col("pid").alias("id"), F.col("course").alias("place")), k)
    distance = F.round(F.col("distance") / math.sqrt(len(COURSE_DAYS)), 4)
    return near.select(F.col("id").alias("pid"), "rank", "neighbour", distance.alias("distance"))
