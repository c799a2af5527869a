"""Pseudonymous patient table for researchers.

Patients are told apart by sex, decade of birth and town.  A combination that fits
fewer than ``MIN_GROUP`` patients first loses its town, then its decade, and is left
out if it is still too rare.  These steps work on the counts of the combinations
alone; the patients are joined with the outcome once.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging

MIN_GROUP = 5
TRAITS = ["sexo", "birth_decade", "municipio_residencia"]
FINDINGS = ["fenotipo_al_diagnostico", "patron_debilidad_inicial", "estudio_gen_c9"]


def pseudonym(pid: Column | str, secret: str) -> Column:
    """Keyed hash (HMAC-SHA256) of a patient key.  The secret travels with the
    function, so that query plans and event logs do not show it."""

    @F.pandas_udf("string")
    def of(pids: pd.Series) -> pd.Series:
        return pids.map(lambda p: hmac.new(secret.encode(), p.encode(), hashlib.sha256).hexdigest())

    return of(pid)


def _same(a: DataFrame, b: DataFrame, names: list[str]) -> Column:
    """Rows equal in all of ``names``, NULL equalling NULL."""
    condition = F.lit(True)
    for name in names:
        condition &= a[name].eqNullSafe(b[name])
    return condition


def released_traits(groups: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """What may be released of each combination of traits.

    ``groups`` has the traits and ``n``, the patients they fit.  The result has each
    combination that is released, with a struct ``shown`` of the traits to show."""
    shown = groups.select("*", F.struct(*TRAITS).alias("shown"))
    for hidden in ("municipio_residencia", "birth_decade", None):
        sizes = shown.groupBy(F.col("shown").alias("group")).agg(F.sum("n").alias("size"))
        shown = shown.join(sizes, F.col("shown") == F.col("group"))
        rare = F.col("size") < min_group
        if hidden is None:
            shown = shown.where(~rare)
        else:
            shown = shown.withColumn("shown", F.when(rare, F.col("shown").withField(hidden, F.lit(None).cast(groups.schema[hidden].dataType))).otherwise(F.col("shown")))
        shown = shown.select(*TRAITS, "n", "shown")
    return shown.drop("n")


def research_release(patients: DataFrame, clinical: DataFrame, secret: str, min_group: int = MIN_GROUP) -> DataFrame:
    """``pseudonym``, traits and findings of every patient with a registration and a
    diagnostic record, in which each combination of traits fits at least ``min_group``
    patients.  Of several values of a patient the smallest counts."""

    def smallest(table: DataFrame, columns: list[str]) -> DataFrame:
        return table.where("pid IS NOT NULL").groupBy("pid").agg(*[F.min(c).alias(c) for c in columns])

    staging = Staging(patients.sparkSession, "release")
    decade = (F.floor(F.year("fecha_nacimiento") / 10) * 10).cast("int")
    people = staging.write(smallest(patients.withColumn("birth_decade", decade), TRAITS).join(smallest(clinical, FINDINGS), "pid"))
    groups = staging.write(people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")))
    # a stored table has a known size: Spark broadcasts it only if it is small
    shown = staging.write(released_traits(groups, min_group))
    return people.join(shown, _same(people, shown, TRAITS)).select(pseudonym("pid", secret).alias("pseudonym"), "shown.*", *FINDINGS)
