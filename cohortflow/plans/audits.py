"""Data-quality jobs over the registry: rows set aside by cleaning, values
that failed to parse, corrections that cannot apply, duplicate and orphan
patients, and a few registry summaries."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cohortflow.functions.cleaning import clean_missing, is_marker
from cohortflow.operators import columns as C
from cohortflow.operators.joins import anti_join
from cohortflow.operators.rows import delete_rows, drop_null_keys, patch_rows, unmatched_corrections
from cohortflow.plans import registry as R

# Stored visit-date column of each raw visit table.
VISIT_DATE_COLUMNS = {
    "esc_val_ela": "fecha_visita_esc_val_ela",
    "fun_res": "fecha_visita_fun_res",
    "datos_antro": "fecha_visita_datos_antro",
}

# Cleaned column names of each correctable table, given its raw columns.
RENAMES = {"datos_antro": R.NUTRITION_RENAMES, "fun_res": R.RESPIRATORY_RENAMES}


def keyless_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw visit rows with a stored NULL pid or visit date, which the cleaners
    drop: ``source_table``, ``fecha_visita_raw``, what is ``missing``, and every
    column of the three forms."""
    out = None
    for name, df in raw_tables.items():
        pid, date = F.col("pid"), F.col(VISIT_DATE_COLUMNS[name])
        missing = F.concat_ws(",", F.when(pid.isNull(), F.lit("pid")), F.when(date.isNull(), F.lit("fecha_visita")))
        rows = df.where(pid.isNull() | date.isNull())
        rows = rows.select(F.lit(name).alias("source_table"), date.alias("fecha_visita_raw"), missing.alias("missing"), *df.columns)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def cleaned_columns(table: str, raw_columns: list[str]) -> list[str]:
    """Columns of a correctable table after the cleaning renames."""
    renames = RENAMES[table]
    return [renames.get(c, c) for c in raw_columns]


def unmatched_patches(patches: DataFrame, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Corrections that cannot apply: unknown table, unknown row, or a column
    the table does not have after renames (``id`` and the audit pair count)."""
    out = patches.where(~F.col("table_name").isin(*RENAMES)).withColumn("problem", F.lit("unknown table"))
    for table in RENAMES:
        mine = patches.where(F.col("table_name") == table)
        columns = cleaned_columns(table, raw_tables[table].columns)
        out = out.unionByName(unmatched_corrections(raw_tables[table], mine, columns=columns))
    return out.select("patch_id", "table_name", "row_id", "column_name", "problem")


# Status of a stored value under its cleaner.
NULL, MARKER, REJECTED, VALID = 0, 1, 2, 3


def _statuses(table: str, kept: DataFrame) -> tuple[DataFrame, list[str]]:
    """Kept rows with one status code per parsed column (the parser runs once
    per cell); parsing applies the cleaner's own marker clearing."""
    kinds = R.parsed_columns(table, kept.columns)
    status = {}
    for c, k in kinds.items():
        raw = F.col(c)
        parsed = R.PARSERS[k](clean_missing(raw, empty=True))
        status[f"_s_{c}"] = (
            F.when(raw.isNull(), F.lit(NULL))
            .when(is_marker(raw), F.lit(MARKER))
            .when(parsed.isNull(), F.lit(REJECTED))
            .otherwise(F.lit(VALID))
        )
    return kept.select("id", *kinds, *[e.alias(n) for n, e in status.items()]), list(kinds)


def _counted(table: str, kept: DataFrame, observation: Observation) -> tuple[DataFrame, list[str]]:
    """Each stored value that is neither missing nor parseable, with its row id
    and column; reading it counts the statuses of all values on the way."""
    coded, cols = _statuses(table, kept)
    counts = [F.count(F.lit(1)).alias("n_rows")]
    counts += [F.count_if(F.col(f"_s_{c}") == code).alias(f"{code} {c}") for c in cols for code in (NULL, MARKER, REJECTED, VALID)]
    entries = [F.when(F.col(f"_s_{c}") == REJECTED, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in cols]
    cells = coded.observe(observation, *counts).select(F.col("id").alias("row_id"), F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return cells.select(F.lit(table).alias("table_name"), "row_id", "e.column_name", "e.raw_value"), cols


def kept_rows(raw: dict[str, DataFrame], patches: DataFrame | None, exclusions: DataFrame | None) -> dict[str, DataFrame]:
    """The rows each cleaner keeps, as text after corrections and the
    leap-day repair, before the empty-assessment filter, with cleaned column
    names; BMI is as recorded, before imputation."""
    patients = C.rename(raw["pacientes"], R.PATIENT_RENAMES)
    clinical = C.rename(raw["datos_clinicos"], R.CLINICAL_RENAMES)
    if exclusions is not None:
        clinical = clinical.withColumn("_pid", clean_missing("pid"))
        clinical = delete_rows(clinical, exclusions.select(F.col("pid").alias("_pid")), "_pid").drop("_pid")
    return {
        "pacientes": patients,
        "datos_clinicos": clinical,
        "datos_antro": R.prepare_nutrition(raw["datos_antro"], patches),
        "fun_res": R.prepare_respiratory(raw["fun_res"], patches),
        "esc_val_ela": drop_null_keys(C.rename(raw["esc_val_ela"], R.FUNCTIONAL_RENAMES), ["pid", "fecha_visita"]),
    }


def value_audit(kept: dict[str, DataFrame], store_rejected: Callable[[DataFrame], None]) -> DataFrame:
    """Per parsed column of every cleaned table: rows, stored NULLs, markers,
    rejected and valid values.  The rejected values themselves go to
    ``store_rejected``; the same pass over each table counts and finds them."""
    observations = {table: Observation() for table in kept}
    found = {table: _counted(table, df, observations[table]) for table, df in kept.items()}
    store_rejected(reduce(DataFrame.unionByName, [cells for cells, _ in found.values()]))
    rows = []
    for table, (_, cols) in found.items():
        counts = observations[table].get
        rows += [(table, c, counts["n_rows"], *(counts[f"{code} {c}"] for code in (NULL, MARKER, REJECTED, VALID))) for c in cols]
    spark = next(iter(kept.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, column_name string, n_rows long, n_null long, n_marker long, n_rejected long, n_valid long")


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """Patients registered more than once, with how many distinct hospital
    and health-card numbers their rows carry."""
    return (
        patients.where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("nhc").alias("n_nhc"),
            F.count_distinct("cip").alias("n_cip"),
        )
        .where(F.col("n_rows") >= 2)
    )


def orphan_visits(timeline: DataFrame, patients: DataFrame) -> DataFrame:
    """Timeline patients without a registration row, with their number of
    timeline dates and first and last dated visit."""
    seen = timeline.where(F.col("pid").isNotNull())
    orphans = anti_join(seen, patients.where(F.col("pid").isNotNull()), ["pid"])
    return orphans.groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.min("fecha_visita").alias("first_visit"),
        F.max("fecha_visita").alias("last_visit"),
    )


def latest_status(scored: DataFrame) -> DataFrame:
    """Each patient's rows on their latest dated assessment.  The limit on the rank is
    applied before the shuffle too, so a patient's many visits never meet in one task."""
    latest_first = Window.partitionBy("pid").orderBy(F.col("fecha_visita").desc())
    dated = scored.where(F.col("fecha_visita").isNotNull()).select("pid", "fecha_visita", "portador_peg", "alsfrs_total", "kings_c", "mitos")
    return dated.withColumn("_rank", F.rank().over(latest_first)).where("_rank = 1").drop("_rank")


def monthly_active_patients(timeline: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct patients per calendar month (HyperLogLog++), for
    dashboards: mergeable sketches, so the cost is one pass and a tiny
    shuffle however many patients there are."""
    dated = timeline.where(F.col("pid").isNotNull() & F.col("fecha_visita").isNotNull())
    return dated.groupBy(F.trunc("fecha_visita", "month").alias("month")).agg(
        F.approx_count_distinct("pid", relative_error).cast("double").alias("patients")
    )


def strict_forms(raw: dict[str, DataFrame], patches: DataFrame, exclusions: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """How many corrections each form has and how many find nothing to correct,
    ``(form, corrections, unmatched)``, and the corrected forms as text.

    A correction is a row of ``patches`` or, for the diagnostic records, an
    excluded patient; a missing-value marker names no patient.
    """
    visits = {t: drop_null_keys(C.rename(raw[t], RENAMES[t]), ["pid", "fecha_visita"]) for t in RENAMES}
    clinical = raw["datos_clinicos"]
    named = patches.withColumn("form", F.col("table_name"))
    excluded = exclusions.select("pid").distinct()
    present = clinical.select("pid").where(~is_marker(F.col("pid"), empty=False))
    missed = [patches.where(~F.col("table_name").isin(*RENAMES)).select(F.col("table_name").alias("form"))]
    missed += [unmatched_corrections(df, patches.where(F.col("table_name") == t)).select(F.lit(t).alias("form")) for t, df in visits.items()]
    missed.append(excluded.join(present, "pid", "left_anti").select(F.lit("datos_clinicos").alias("form")))
    counted = [named.select("form"), excluded.select(F.lit("datos_clinicos").alias("form"))]
    one, none = F.lit(1), F.lit(0)
    entries = reduce(DataFrame.unionByName, [df.select("form", one.alias("made"), none.alias("missed")) for df in counted] + [df.select("form", none.alias("made"), one.alias("missed")) for df in missed])
    forms = clinical.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, [*RENAMES, "datos_clinicos"]))).alias("form"), none.alias("made"), none.alias("missed"))
    counts = entries.unionByName(forms).groupBy("form").agg(F.sum("made").alias("corrections"), F.sum("missed").alias("unmatched"))
    corrected = {t: patch_rows(df, patches.where(F.col("table_name") == t), columns=df.columns) for t, df in visits.items()}
    corrected["datos_clinicos"] = delete_rows(clinical, excluded.where(~is_marker(F.col("pid"), empty=False)), "pid")
    return counts, corrected
