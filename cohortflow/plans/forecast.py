"""Forecast of the need for a feeding tube within a year of an assessment.

Patients are dealt to folds.  The assessments of each fold are forecast by a
logistic regression that learned from the patients of the other folds, so every
forecast is one for a patient that the model has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.staging import Staging

FOLDS = 3
HORIZON_DAYS = 365
SCORES = ("alsfrs_bulbar", "alsfrs_gmotor", "alsfrs_resp", "deglucion")
MEASURES = ("peso", "imc")


def patient_days(scored: DataFrame, nutrition: DataFrame) -> DataFrame:
    """One row per patient and day with a visit: the day's lowest scores and
    measures, and whether a feeding tube was indicated or known to be."""
    assessed = scored.select("pid", "fecha_visita", F.lit(1).alias("assessed"), F.col("indicacion_peg").cast("int").alias("known"), *SCORES)
    fed = nutrition.select("pid", "fecha_visita", F.lit(1).alias("weighed"), F.col("indicacion_peg").cast("int").alias("indicated"), *MEASURES)
    rows = assessed.unionByName(fed, allowMissingColumns=True).where("pid IS NOT NULL AND fecha_visita IS NOT NULL")
    highest = [F.max(c).alias(c) for c in ("assessed", "weighed", "known", "indicated")]
    return rows.groupBy("pid", "fecha_visita").agg(*highest, *[F.min(c).cast("double").alias(c) for c in (*SCORES, *MEASURES)])


def with_history(days: DataFrame) -> tuple[DataFrame, list[str]]:
    """``days`` with ``needed``, whether a tube is indicated within the horizon,
    and the named features, taken from the patient's visits up to that day."""
    day = F.unix_date("fecha_visita")
    ordered = Window.partitionBy("pid").orderBy(day)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    years = (day - F.first(day).over(so_far)) / 365.25
    features: dict[str, Column] = {
        "years": F.least(years, F.lit(10.0)),
        "early": F.exp(-years),
        "visits": F.log1p(F.count(F.lit(1)).over(so_far)),
        "weighings": F.log1p(F.count("weighed").over(so_far)),
        "refusals": F.log1p(F.count_if(F.col("indicated") == 0).over(so_far)),
        "indications": F.log1p(F.count_if(F.col("indicated") == 1).over(so_far)),
        "season": F.least(F.greatest(F.year("fecha_visita") - 2018, F.lit(-10)), F.lit(10)),
    }
    for c in (*SCORES, *MEASURES):
        latest, first = F.last(c, ignorenulls=True).over(so_far), F.first(c, ignorenulls=True).over(so_far)
        features[f"has_{c}"] = latest.isNotNull()
        features[f"last_{c}"] = F.least(F.greatest(F.coalesce(latest, F.lit(0.0)), F.lit(-200.0)), F.lit(200.0))
        features[f"change_{c}"] = F.least(F.greatest(F.coalesce(latest - first, F.lit(0.0)), F.lit(-50.0)), F.lit(50.0))
    needed = F.coalesce(F.max("indicated").over(ordered.rangeBetween(1, HORIZON_DAYS)) == 1, F.lit(False))
    return days.select("*", needed.alias("needed"), *[f.cast("double").alias(f"f_{n}") for n, f in features.items()]), [f"f_{n}" for n in features]


def peg_need_forecast(scored: DataFrame, nutrition: DataFrame, last_day: dt.date) -> DataFrame:
    """``pid, fecha_visita, indicated, probability`` for every patient and day
    assessed up to ``last_day`` without a known indication.

    Learning rows are those to be forecast.  Where the other folds show only one
    outcome, or no patient at all, the forecast is their smoothed share."""
    staging = Staging(scored.sparkSession, "peg-forecast")
    history, names = with_history(patient_days(scored, nutrition))
    asked = history.where((F.col("assessed") == 1) & (F.coalesce("known", F.lit(0)) == 0) & (F.col("fecha_visita") <= F.lit(last_day)))
    fold = F.pmod(F.xxhash64("pid"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = staging.write(asked.select("pid", "fecha_visita", fold, F.col("needed").cast("double").alias("label"), *names))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("fold", "label", "features")
    counts = {r["fold"]: (r["n"], r["positive"]) for r in rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive")).collect()}
    forecast = None
    for held_out in range(FOLDS):
        others = [c for f, c in counts.items() if f != held_out]
        n, positive = sum(c[0] for c in others), sum(c[1] for c in others)
        own = rows.where(F.col("fold") == held_out)
        if 0 < positive < n:
            model = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors.where(F.col("fold") != held_out))
            # the plan holds only the coefficients, not the model
            odds = sum((F.col(c) * w for c, w in zip(names, model.coefficients.toArray().tolist())), F.lit(model.intercept))
            own = own.withColumn("p", 1 / (1 + F.exp(-odds)))
        else:
            own = own.withColumn("p", F.lit((positive + 1) / (n + 2)))
        own = own.select("pid", "fecha_visita", (F.col("label") == 1).alias("indicated"), F.col("p").alias("probability"))
        forecast = own if forecast is None else forecast.unionByName(own)
    return forecast
