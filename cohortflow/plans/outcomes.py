"""Course of disease: milestones of care, progression, survival, and the scores
that clinicians typed against those computed from the items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import scores as S
from cohortflow.functions.cleaning import parse_int

MILESTONES = ("diagnosis", "riluzole", "first_visit", "peg_indicated", "peg_fitted", "niv_indicated", "niv_fitted", "death")
DAYS_PER_YEAR = 365.25
TREATMENTS = ("riluzole", "peg", "niv")


def milestones(
    clinical: DataFrame, patients: DataFrame, functional: DataFrame, respiratory: DataFrame, nutrition: DataFrame
) -> DataFrame:
    """``pid, milestone, fecha, days_from_diagnosis``: the earliest date of each
    milestone that a patient has reached.

    All tables are reduced to dates, stacked, and brought to one row per patient
    by partial minima, so a patient's many visits never meet in one task."""
    visit = F.col("fecha_visita")
    dated = [
        clinical.select("pid", F.col("fecha_diagnostico").alias("diagnosis"), F.col("fecha_inicio_riluzol").alias("riluzole")),
        patients.select("pid", F.col("fecha_exitus").alias("death")),
        functional.select("pid", visit.alias("first_visit")),
        respiratory.select(
            "pid",
            visit.alias("first_visit"),
            F.when(F.col("indicacion_vmni"), visit).alias("niv_indicated"),
            F.when(F.col("portador_vmni"), visit).alias("niv_fitted"),
        ),
        nutrition.select(
            "pid",
            visit.alias("first_visit"),
            F.col("fecha_indicacion_peg").alias("peg_indicated"),
            F.col("fecha_colocacion_peg").alias("peg_fitted"),
        ),
    ]
    stacked = dated[0]
    for table in dated[1:]:
        stacked = stacked.unionByName(table, allowMissingColumns=True)
    firsts = stacked.where("pid IS NOT NULL").groupBy("pid").agg(*[F.min(m).alias(m) for m in MILESTONES])
    rows = firsts.withColumn("diagnosed", F.col("diagnosis")).unpivot(["pid", "diagnosed"], list(MILESTONES), "milestone", "fecha")
    return rows.where("fecha IS NOT NULL").select("pid", "milestone", "fecha", F.date_diff("fecha", "diagnosed").alias("days_from_diagnosis"))


def progression_rates(scored: DataFrame) -> DataFrame:
    """``pid, n_points, first_date, last_date, points_per_year``: the slope of the
    ALSFRS-R total over time, for patients scored on two dates or more.  Repeated
    scores of one day count once."""
    points = scored.select("pid", "fecha_visita", "alsfrs_total").dropna().distinct()
    fitted = points.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("fecha_visita").alias("first_date"),
        F.max("fecha_visita").alias("last_date"),
        F.regr_slope("alsfrs_total", F.unix_date("fecha_visita")).alias("slope"),
    )
    return fitted.where("first_date < last_date").select(
        "pid", "n_points", "first_date", "last_date", F.round(F.col("slope") * DAYS_PER_YEAR, 6).alias("points_per_year")
    )


def follow_up(clinical: DataFrame, patients: DataFrame, timeline: DataFrame) -> DataFrame:
    """``pid, diagnosed, days, dead``: how long each patient was followed after
    the first diagnosis, until death or else the last visit.  Patients without
    either, or whose follow-up ends before it begins, are left out."""
    events = (
        clinical.select("pid", F.col("fecha_diagnostico").alias("diagnosed"))
        .unionByName(patients.select("pid", F.col("fecha_exitus").alias("died")), allowMissingColumns=True)
        .unionByName(timeline.select("pid", F.col("fecha_visita").alias("seen")), allowMissingColumns=True)
    )
    known = events.where("pid IS NOT NULL").groupBy("pid").agg(F.min("diagnosed").alias("diagnosed"), F.min("died").alias("died"), F.max("seen").alias("seen"))
    days = F.date_diff(F.coalesce("died", "seen"), "diagnosed").alias("days")
    return known.select("pid", "diagnosed", days, F.col("died").isNotNull().alias("dead")).where("days >= 0")


def survival_by_phenotype(clinical: DataFrame, patients: DataFrame, timeline: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of survival after diagnosis, one row per phenotype
    and day with a death: ``fenotipo_al_diagnostico, days, at_risk, deaths,
    survival``.

    Patients without a date of death are censored at their last visit.  Follow-up
    times are counted per phenotype and day before anything is ordered, so the
    windows hold one row per day, however many patients there are."""
    phenotypes = clinical.select("pid", "fenotipo_al_diagnostico").distinct()
    followed = follow_up(clinical, patients, timeline).join(phenotypes, "pid")
    per_day = followed.groupBy("fenotipo_al_diagnostico", "days").agg(F.count(F.lit(1)).alias("leaving"), F.count_if("dead").alias("deaths"))
    by_day = Window.partitionBy("fenotipo_al_diagnostico").orderBy("days")
    from_day_on = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    deadly = per_day.withColumn("at_risk", F.sum("leaving").over(from_day_on)).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return deadly.select("fenotipo_al_diagnostico", "days", "at_risk", "deaths", survival.alias("survival"))


def treatment_periods(clinical: DataFrame, patients: DataFrame, functional: DataFrame, respiratory: DataFrame, nutrition: DataFrame) -> DataFrame:
    """``pid, first_day, last_day, riluzole, peg, niv``: when each patient was on
    which treatments, in longest runs of days with at least one.

    Riluzole is taken from its first start on.  Feeding tube and ventilation are as
    last recorded, of a day's answers yes wins, and unknown is no.  The last day is
    that of death, else of the last visit.

    All tables are stacked and brought to one row per patient and day by partial
    maxima.  So the windows over a patient hold one row per day at most, however
    many visits there are."""
    day, on = F.col("fecha_visita").alias("day"), F.lit(True)
    dated = [
        clinical.select("pid", F.col("fecha_inicio_riluzol").alias("day"), on.alias("riluzole")),
        patients.select("pid", F.col("fecha_exitus").alias("day"), on.alias("died")),
        functional.select("pid", day, on.alias("seen")),
        respiratory.select("pid", day, on.alias("seen"), F.col("portador_vmni").alias("niv")),
        nutrition.select("pid", day, on.alias("seen"), F.col("portador_peg").alias("peg")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dated).where("pid IS NOT NULL AND day IS NOT NULL")
    days = stacked.groupBy("pid", "day").agg(*[F.max(c).alias(c) for c in ("died", "seen", *TREATMENTS)])
    patient = Window.partitionBy("pid")
    in_order = patient.orderBy("day")
    end = F.coalesce(F.min(F.when(F.col("died"), F.col("day"))).over(patient), F.max(F.when(F.col("seen"), F.col("day"))).over(patient))
    known = {t: F.coalesce(F.last(t, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(False)) for t in TREATMENTS}
    state = F.struct(*TREATMENTS)
    changes = days.select("pid", "day", end.alias("end"), *[c.alias(t) for t, c in known.items()]).where("day <= end")
    changes = changes.withColumn("before", F.lag(state).over(in_order)).where(F.col("before").isNull() | (F.col("before") != state))
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("end"))
    return changes.select("pid", F.col("day").alias("first_day"), until.alias("last_day"), *TREATMENTS).where("riluzole OR peg OR niv")


def score_discrepancies(assessments: DataFrame, kings_terms: Column) -> DataFrame:
    """``id, updated_datetime, score, stated, computed`` for every typed score that
    differs from the computed one.

    ``assessments`` have their PEG status and the scores as typed: ``kings_r`` and,
    read as integers, ``stated_total``, ``stated_total_bulbar`` and
    ``stated_mitos``.  ``kings_terms`` are the table-wide deficits
    (:func:`~cohortflow.functions.scores.deficit_terms`)."""
    scored = S.with_kings_stage(assessments.withColumns(S.alsfrs_subscores()), terms=kings_terms).withColumn("mitos", S.mitos_stage())
    pairs = {
        "total": (parse_int("stated_total"), "alsfrs_total"),
        "total_bulbar": (parse_int("stated_total_bulbar"), "alsfrs_bulbar"),
        "mitos": (parse_int("stated_mitos"), "mitos"),
        "kings": (F.nullif("kings_r", F.lit("")), "kings_c"),
    }
    listed = [F.struct(F.lit(n).alias("score"), a.cast("string").alias("stated"), F.col(b).cast("string").alias("computed")) for n, (a, b) in pairs.items()]
    return scored.select("id", "updated_datetime", F.inline(F.array(*listed))).where("stated != computed").distinct()
