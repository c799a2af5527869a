"""Orders in which patients reach the milestones of their disease and care.

A patient has at most eight milestones, so all ordered selections of them that the
dates allow are at most 247.  Each patient lists these within one row, and the
pathways are then counted by partial sums, without comparing patients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging

MIN_SHARE = 0.05  # of the patients
PATH = "array<struct<pathway:string,first:date,last:date,steps:int>>"


def _followed(reached: Column) -> Column:
    """All pathways through ``reached``, milestones with their dates in order of time.

    Each milestone starts a pathway and continues those that ended before its day."""

    def with_next(paths: Column, step: Column) -> Column:
        start = F.struct(step.milestone.alias("pathway"), step.fecha.alias("first"), step.fecha.alias("last"), F.lit(1).alias("steps"))
        longer = F.transform(
            F.filter(paths, lambda p: p["last"] < step.fecha),
            lambda p: F.struct(
                F.concat(p.pathway, F.lit(" > "), step.milestone).alias("pathway"), p["first"].alias("first"), step.fecha.alias("last"), (p.steps + 1).alias("steps")
            ),
        )
        return F.concat(paths, longer, F.array(start)).cast(PATH)

    return F.filter(F.aggregate(reached, F.array().cast(PATH), with_next), lambda p: p.steps > 1)


def care_pathways(milestones: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``pathway, patients, median_days``: every order of two or more milestones
    that at least ``min_share`` of the patients follow, and the median time from its
    first to its last milestone.

    ``milestones(pid, milestone, fecha)`` has one row per patient and milestone.  A
    patient follows a pathway if the dates of its milestones rise strictly; other
    milestones may lie anywhere."""
    staging = Staging(milestones.sparkSession, "pathways")
    reached = F.sort_array(F.collect_list(F.struct("fecha", "milestone"))).alias("reached")
    patients = staging.write(milestones.groupBy("pid").agg(reached))
    everyone = patients.count()
    followed = patients.select(F.inline(_followed(F.col("reached"))))
    counted = followed.groupBy("pathway").agg(F.count(F.lit(1)).alias("patients"), F.median(F.date_diff("last", "first")).alias("median_days"))
    common = staging.write(counted.where(F.col("patients") / everyone >= min_share))
    staging.drop(patients)
    return common
