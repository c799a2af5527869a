"""How age, sex and phenotype change the risk of dying after diagnosis.

A proportional hazards model compares each patient who dies with all who are still
followed on that day.  Its sums over these risk sets come from sums per day, phenotype
and sex, which Spark adds up anew for each step of Newton's method.  What reaches the
driver grows with the days of follow-up and the phenotypes, not with the patients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.plans.outcomes import follow_up
from cohortflow.sources.staging import Staging

DAYS_PER_DECADE = 3652.5
OLDEST = 12  # decades
STEPS = 50
COLUMNS = "factor string, level string, patients long, hazard_ratio double, low double, high double"


def rated_patients(clinical: DataFrame, patients: DataFrame, timeline: DataFrame) -> DataFrame:
    """``days, dead, age, male, phenotype`` of every followed patient whose factors
    are all known.  Of several values the smallest counts."""
    traits = (
        patients.select("pid", "fecha_nacimiento", "sexo")
        .unionByName(clinical.select("pid", F.col("fenotipo_al_diagnostico").alias("phenotype")), allowMissingColumns=True)
        .groupBy("pid")
        .agg(*[F.min(c).alias(c) for c in ("fecha_nacimiento", "sexo", "phenotype")])
    )
    known = follow_up(clinical, patients, timeline).join(traits, "pid")
    age = (F.date_diff("diagnosed", "fecha_nacimiento") / DAYS_PER_DECADE).alias("age")
    rows = known.select("days", "dead", age, (F.col("sexo") == "Male").cast("int").alias("male"), "phenotype")
    return rows.dropna().where(F.col("age").between(0, OLDEST))


@dataclass
class Fit:
    likelihood: float
    gradient: np.ndarray
    information: np.ndarray  # negative second derivatives


def evaluate(rows: DataFrame, levels: list[str], beta: np.ndarray) -> Fit:
    """The log partial likelihood (Breslow's for equal times) less half the sum of
    squares of ``beta``: coefficients of age, sex and the phenotypes ``levels``."""
    weight = F.exp(F.col("age") * float(beta[0]))
    sums = rows.groupBy("days", "phenotype", "male").agg(
        *[F.sum(weight * F.pow("age", F.lit(n))).alias(f"s{n}") for n in range(3)],
        F.count_if("dead").alias("deaths"),
        F.sum(F.when(F.col("dead"), F.col("age")).otherwise(0.0)).alias("dead_age"),
    )
    table = sums.toPandas()
    groups = table[["male", "phenotype"]].drop_duplicates()
    features = np.column_stack([groups["male"], *[groups["phenotype"] == level for level in levels]]).astype(float)
    factor = np.exp(features @ beta[1:])
    # one row per day, one column per sex and phenotype
    order = pd.MultiIndex.from_frame(groups)
    wide = {c: table.pivot(index="days", columns=["male", "phenotype"], values=c).reindex(columns=order).fillna(0).to_numpy() for c in ("s0", "s1", "s2", "deaths", "dead_age")}
    at_risk = [np.cumsum((wide[f"s{n}"] * factor)[::-1], axis=0)[::-1] for n in range(3)]
    deaths = wide["deaths"].sum(axis=1)
    total = at_risk[0].sum(axis=1)
    means = np.column_stack([at_risk[1].sum(axis=1), at_risk[0] @ features]) / total[:, None]
    share = deaths / total
    second = np.zeros((len(beta), len(beta)))
    second[0, 0] = share @ at_risk[2].sum(axis=1)
    second[0, 1:] = second[1:, 0] = (share @ at_risk[1]) @ features
    second[1:, 1:] = features.T @ ((share @ at_risk[0])[:, None] * features)
    of_dead = np.concatenate([[wide["dead_age"].sum()], wide["deaths"].sum(axis=0) @ features])
    return Fit(
        float(of_dead @ beta - deaths @ np.log(total) - beta @ beta / 2),
        of_dead - deaths @ means - beta,
        second - (means * deaths[:, None]).T @ means + np.eye(len(beta)),
    )


def survival_factors(clinical: DataFrame, patients: DataFrame, timeline: DataFrame) -> DataFrame:
    """``factor, level, patients, hazard_ratio, low, high``: how many times higher the
    risk of dying is for each decade of age, for men, and for each phenotype against
    the most frequent one, with 95 % limits.  Without patients there is no row."""
    rows = Staging(clinical.sparkSession, "survival-factors").write(rated_patients(clinical, patients, timeline))
    counts = rows.groupBy("phenotype").agg(F.count(F.lit(1)).alias("n"), F.sum("male").alias("men")).collect()
    if not counts:
        return clinical.sparkSession.createDataFrame([], COLUMNS)
    sizes = {r["phenotype"]: r["n"] for r in sorted(counts, key=lambda r: (-r["n"], r["phenotype"].encode()))}
    levels = list(sizes)[1:]
    beta = np.zeros(2 + len(levels))
    fit = evaluate(rows, levels, beta)
    for _ in range(STEPS):
        step = np.linalg.solve(fit.information, fit.gradient)
        if np.abs(step).max() < 1e-9:
            break
        while (new := evaluate(rows, levels, beta + step)).likelihood < fit.likelihood - 1e-9 * abs(fit.likelihood):
            step /= 2
        beta, fit = beta + step, new
    spread = 1.96 * np.sqrt(np.diag(np.linalg.inv(fit.information)))
    names = [("age", "decade", sum(sizes.values())), ("sex", "Male", sum(r["men"] for r in counts)), *[("phenotype", level, sizes[level]) for level in levels]]
    table = [(*name, *np.exp([b, b - s, b + s]).tolist()) for name, b, s in zip(names, beta, spread)]
    return clinical.sparkSession.createDataFrame(table, COLUMNS)
