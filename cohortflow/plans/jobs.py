"""Runnable registry jobs.

Each job takes a ``SparkSession`` and the folder that holds the raw tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that publish a
table or report write it under :func:`cohortflow.session.work_dir` (a folder
of the cluster's shared checkpoint location unless ``cohortflow.work.dir``
is set) and return what was written, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions import harmonize as H
from cohortflow.functions import scores as S
from cohortflow.functions.cleaning import (
    clean_missing,
    has_word,
    parse_checkbox,
    parse_date,
    parse_double,
    parse_int,
    parse_yes_no,
    recode,
    split_parts,
)
from cohortflow.functions import vocab as V
from cohortflow.operators import columns as C
from cohortflow.operators.components import link_patients
from cohortflow.operators.joins import left_join, with_missing_keys
from cohortflow.operators import rows as row_ops
from cohortflow.operators.rows import delete_rows, in_year, patch_rows
from cohortflow.operators.versions import latest_versions
from cohortflow.operators.windows import fill_forward, undated_slices
from cohortflow.plans import audits as A
from cohortflow.plans import cohorts as K
from cohortflow.plans import courses, forecast, hazards, misspelt, outcomes, pathways, release, revisions
from cohortflow.plans import registry as R
from cohortflow.session import work_dir
from cohortflow.sources.parts import read_parts, replace_parts
from cohortflow.sources.reports import CSV_READ_OPTIONS, read_csv_report, read_report, write_report, write_table
from cohortflow.sources.staging import Staging
from cohortflow.sources.store import current, dataset_folder, publish, versions
from cohortflow.sources.tables import read_exclusions, read_form_table, read_patches, table_path

DEFAULT_YEAR = 2022
LAST_FORECAST_DAY = dt.date(2022, 2, 24)  # a year before the snapshot, so that every outcome is known
REVISED_YEARS = range(2013, 2023)
RAW_DATES = (
    "fecha_visita_datos_antro",
    "fecha_indicacion_peg",
    "fecha_colocacion_peg",
    "fecha_complicacion_peg",
    "fecha_suplementacion_nutricional",
    "fecha_inicio_suplementacion_nutricional_entera",
)
RAW_ITEMS = list(S.ITEMS[:-1]) + ["insuficiencia_respiratoria"]


# -- inputs ---------------------------------------------------------------------


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw form table."""
    return read_form_table(spark, root, name)


def patches(spark: SparkSession, root: str) -> DataFrame:
    return read_patches(spark, table_path(root, "patches"))


def exclusions(spark: SparkSession, root: str) -> DataFrame:
    return read_exclusions(spark, table_path(root, "exclusions"))


def patients_table(spark: SparkSession, root: str) -> DataFrame:
    return R.clean_patients(raw(spark, root, "pacientes"))


def clinical_table(spark: SparkSession, root: str) -> DataFrame:
    return R.clean_clinical(raw(spark, root, "datos_clinicos"), exclusions(spark, root))


def nutrition_table(spark: SparkSession, root: str, keep_ids: bool = False) -> DataFrame:
    return R.clean_nutrition(raw(spark, root, "datos_antro"), patches(spark, root), keep_ids)


def respiratory_table(spark: SparkSession, root: str) -> DataFrame:
    return R.clean_respiratory(raw(spark, root, "fun_res"), patches(spark, root))


def functional_table(spark: SparkSession, root: str, keep_ids: bool = False) -> DataFrame:
    return R.clean_functional(raw(spark, root, "esc_val_ela"), keep_ids)


def timeline(spark: SparkSession, root: str) -> DataFrame:
    return R.followups(functional_table(spark, root), respiratory_table(spark, root), nutrition_table(spark, root))


def asof_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.peg_status_asof(functional_table(spark, root, keep_ids=True), nutrition_table(spark, root, keep_ids=True))


def scored(spark: SparkSession, root: str, staging: Staging | None = None) -> DataFrame:
    """Scored assessments.  The cleaned assessments and nutrition visits are stored once,
    since the timeline, the joins and the table-wide terms all read them; whoever passes
    ``staging`` can delete them afterwards."""
    staging = staging or Staging(spark, "scores")
    peg = ["id", "updated_datetime", "pid", "fecha_visita", "indicacion_peg", "portador_peg"]
    functional = staging.write(functional_table(spark, root, keep_ids=True).select(*peg[:4], *R.ITEMS, "kings_r"))
    nutrition = staging.write(nutrition_table(spark, root, keep_ids=True).select(peg))
    visits = R.followups(functional, respiratory_table(spark, root), nutrition)
    return R.functional_scores(visits, functional, nutrition)


def _publish(spark: SparkSession, root: str, df: DataFrame, name: str, order_by: list[str] | None = None) -> DataFrame:
    """Store a table as the next version of what ``name`` holds for ``root``."""
    return spark.read.parquet(publish(spark, dataset_folder(spark, name, root), lambda path: write_table(df, path, order_by)))


# -- column-cleaning jobs -----------------------------------------------------------


def clean_missing_markers(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value markers to NULL in patient registrations ('' kept)."""
    shown = ["nhc", "sexo", "cip", "ultima_ocupacion", "municipio_residencia"]
    return raw(spark, root, "pacientes").select("id", *[clean_missing(c).alias(c) for c in shown])


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    """Lenient day-month-year parsing of the nutrition dates, uncorrected."""
    return raw(spark, root, "datos_antro").select("id", "updated_datetime", *[parse_date(c).alias(c) for c in RAW_DATES])


def clean_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Yes/no and check-box text to three-valued booleans."""
    df = raw(spark, root, "datos_antro")
    return df.select(
        "id",
        "updated_datetime",
        *[parse_yes_no(c).alias(c) for c in ("indicacion_peg", "portador_peg", "espesante")],
        parse_checkbox("motivo_indicacion_disfagia").alias("motivo_indicacion_disfagia"),
    )


def clean_integers(spark: SparkSession, root: str) -> DataFrame:
    """ALSFRS-R item text to integers, whole numbers only."""
    return raw(spark, root, "esc_val_ela").select("id", "updated_datetime", *[parse_int(c).alias(c) for c in RAW_ITEMS])


def clean_doubles(spark: SparkSession, root: str) -> DataFrame:
    """Anthropometric text to doubles with '.' as the decimal mark."""
    cols = ["estatura", "peso", "peso_premorbido", "peso_colocacion_peg", "imc_actual"]
    return raw(spark, root, "datos_antro").select("id", "updated_datetime", *[parse_double(c).alias(c) for c in cols])


def clean_categories(spark: SparkSession, root: str) -> DataFrame:
    """Open (smoking) and closed (gene results) category fields."""
    df = raw(spark, root, "datos_clinicos")
    return df.select(
        "id",
        H.categorize_open("fumador").alias("fumador"),
        H.gene_result("resultado_estudio_c9").alias("resultado_estudio_c9"),
        H.gene_result("resultado_estudio_sod1").alias("resultado_estudio_sod1"),
    )


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    """Phenotype labels to short codes by exact lookup, markers untouched."""
    df = raw(spark, root, "datos_clinicos")
    return df.select("id", *[recode(c, V.PHENOTYPE_RECODE).alias(c) for c in ("fenotipo_al_diagnostico", "fenotipo_al_exitus")])


def classify_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The onset field split into at most three '@' parts."""
    parts = split_parts(clean_missing("distribucion_al_inicio"))
    df = raw(spark, root, "datos_clinicos").select("id", parts.alias("_p"))
    p = F.col("_p")
    return df.select(
        "id",
        *[F.try_element_at(p, F.lit(i)).alias(f"part_{i}") for i in (1, 2, 3)],
        F.when(p.isNull(), F.lit(0)).otherwise(F.size(p)).cast("int").alias("n_parts"),
    )


def classify_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Whole-word gene and result keywords in the genetics notes."""
    c = F.col("estudio_genetico_otro")
    words = {
        "has_atxn2": V.WORD_ATXN2,
        "has_kennedy": V.WORD_KENNEDY,
        "has_normal": V.WORD_NORMAL,
        "has_intermediate": V.WORD_INTERMEDIATE,
        "has_positive": V.WORD_POSITIVE,
    }
    return raw(spark, root, "datos_clinicos").select("id", *[has_word(c, w).alias(k) for k, w in words.items()])


def _onset(spark: SparkSession, root: str, fn, out: str) -> DataFrame:
    return raw(spark, root, "datos_clinicos").select("id", fn(H.onset_parts("distribucion_al_inicio")).alias(out))


def onset_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Region where weakness began."""
    return _onset(spark, root, H.onset_pattern, "patron_debilidad_inicial")


def neuron_involvement(spark: SparkSession, root: str) -> DataFrame:
    """Initial upper/lower motor neuron involvement."""
    return _onset(spark, root, H.neuron_involvement, "afectacion_motoneurona_inicial")


def neuron_predominance(spark: SparkSession, root: str) -> DataFrame:
    """Predominant motor neuron at onset."""
    return _onset(spark, root, H.neuron_predominance, "predominio_motoneurona_inicial")


def gene_atxn2(spark: SparkSession, root: str) -> DataFrame:
    """ATXN2 result from the genetics notes, one part at a time."""
    df = raw(spark, root, "datos_clinicos")
    return df.select("id", H.gene_atxn2(clean_missing("estudio_genetico_otro")).alias("estudio_gen_atxn2"))


def gene_kennedy(spark: SparkSession, root: str) -> DataFrame:
    """Kennedy result from the whole genetics note."""
    df = raw(spark, root, "datos_clinicos")
    return df.select("id", H.gene_kennedy(clean_missing("estudio_genetico_otro")).alias("estudio_gen_kennedy"))


def harmonize_sex(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "pacientes").select("id", H.sex("sexo").alias("sexo"))


def harmonize_education(spark: SparkSession, root: str) -> DataFrame:
    df = raw(spark, root, "pacientes").select("id", H.education("estudios").alias("estudios"))
    return df.withColumn("estudios_rank", H.education_rank("estudios"))


def harmonize_employment(spark: SparkSession, root: str) -> DataFrame:
    df = raw(spark, root, "pacientes")
    return df.select("id", H.employment("situacion_laboral_actual").alias("situacion_laboral_al_inicio"))


def harmonize_gene_result(spark: SparkSession, root: str) -> DataFrame:
    df = raw(spark, root, "datos_clinicos")
    return df.select(
        "id",
        H.gene_result("resultado_estudio_c9").alias("estudio_gen_c9"),
        H.gene_result("resultado_estudio_sod1").alias("estudio_gen_sod1"),
    )


def harmonize_municipality(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "pacientes").select("id", H.municipality("municipio_residencia").alias("municipio_residencia"))


def harmonize_cognition(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "datos_clinicos").select("id", H.cognition("estudio_cognitivo").alias("resultado_estudio_cognitivo"))


def harmonize_phenotype(spark: SparkSession, root: str) -> DataFrame:
    df = raw(spark, root, "datos_clinicos")
    return df.select("id", *[H.phenotype(c).alias(c) for c in ("fenotipo_al_diagnostico", "fenotipo_al_exitus")])


def harmonize_dysphagia(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "datos_antro").select("id", "updated_datetime", H.dysphagia("disfagia").alias("disfagia"))


def harmonize_peg_usage(spark: SparkSession, root: str) -> DataFrame:
    df = raw(spark, root, "datos_antro").select("id", "updated_datetime", H.peg_usage("uso_peg").alias("uso_peg"))
    return df.withColumn("uso_peg_rank", H.peg_usage_rank("uso_peg"))


# -- rows, corrections, sources --------------------------------------------------------


def scan_table(spark: SparkSession, root: str, name: str = "esc_val_ela") -> DataFrame:
    """A whole raw form table, every column as stored text."""
    return raw(spark, root, name)


def patch_nutrition_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keyed corrections applied to the nutrition export (renamed columns)."""
    df = C.rename(raw(spark, root, "datos_antro"), R.NUTRITION_RENAMES)
    corrections = patches(spark, root).where(F.col("table_name") == "datos_antro")
    out = patch_rows(df, corrections, key="id", columns=[c for c in df.columns if c not in R.AUDIT])
    return out.select("id", "updated_datetime", "fecha_visita", "fecha_indicacion_peg", "fecha_complicacion_peg", "peso", "estatura", "imc")


def unmatched_patches(spark: SparkSession, root: str) -> DataFrame:
    """Corrections whose table, row or column does not exist."""
    tables = {t: raw(spark, root, t) for t in ("datos_antro", "fun_res")}
    return A.unmatched_patches(patches(spark, root), tables)


def delete_excluded(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostic records minus every excluded patient (exact pid text)."""
    df = raw(spark, root, "datos_clinicos").select("id", "pid")
    return delete_rows(df, exclusions(spark, root), "pid")


def repair_leap_day(spark: SparkSession, root: str) -> DataFrame:
    """The impossible leap day replaced in every nutrition date column."""
    df = raw(spark, root, "datos_antro")
    return df.select("id", "updated_datetime", *[recode(c, R.LEAP_DAY_REPAIR).alias(c) for c in RAW_DATES])


def quarantine_keyless_rows(spark: SparkSession, root: str) -> DataFrame:
    """Visit rows set aside for a stored NULL pid or visit date, written with all
    their columns to a quarantine table and listed here."""
    tables = {t: raw(spark, root, t) for t in ("esc_val_ela", "fun_res", "datos_antro")}
    return _publish(spark, root, A.keyless_rows(tables), "quarantine_keyless_rows").select(
        "source_table", "id", "pid", "fecha_visita_raw", "missing"
    )


def empty_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Assessments opened but never filled in, written to a quarantine table."""
    return _publish(spark, root, R.empty_assessments(raw(spark, root, "esc_val_ela")), "quarantine_empty_assessments")


def unparseable_values_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per typed column: stored NULLs, markers, rejected and valid values.
    The rejected values themselves go to a quarantine table."""
    tables = {t: raw(spark, root, t) for t in ("pacientes", "datos_clinicos", "datos_antro", "fun_res", "esc_val_ela")}
    kept = A.kept_rows(tables, patches(spark, root), exclusions(spark, root))
    return A.value_audit(kept, lambda rejected: _publish(spark, root, rejected, "quarantine_rejected_values"))


# -- scores ----------------------------------------------------------------------------


def impute_bmi(spark: SparkSession, root: str) -> DataFrame:
    """Missing BMI from weight and height, recorded values kept."""
    return nutrition_table(spark, root).select("pid", "fecha_visita", "peso", "estatura", "imc")


def threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    """Respiratory readings below the device threshold."""
    df = respiratory_table(spark, root)
    return df.select("pid", "fecha_visita", "pcf", "pim", "sao2_media", *[f"{c}_por_debajo_del_umbral" for c in V.THRESHOLD_TEXTS])


def peg_status_asof(spark: SparkSession, root: str) -> DataFrame:
    """PEG indication and carrier status known at each assessment's date."""
    return asof_rows(spark, root).select("id", "pid", "fecha_visita", "indicacion_peg", "portador_peg")


def score_alsfrs(spark: SparkSession, root: str) -> DataFrame:
    """ALSFRS-R subscores and total per assessment."""
    df = asof_rows(spark, root).withColumns(S.alsfrs_subscores("portador_peg"))
    return df.select("id", "alsfrs_bulbar", "alsfrs_fmotor", "alsfrs_gmotor", "alsfrs_resp", "alsfrs_total")


def stage_kings(spark: SparkSession, root: str) -> DataFrame:
    """King's stage with the registry's whole-table bulbar and arm terms
    (the as-of rows are the assessments themselves, so the terms are taken
    over the assessments table directly)."""
    functional = functional_table(spark, root, keep_ids=True)
    nutrition = nutrition_table(spark, root, keep_ids=True)
    rows = R.peg_status_asof(functional, nutrition)
    return S.with_kings_stage(rows, scope="table", terms=S.deficit_terms(functional)).select("id", "kings_c")


def kings_stage_per_visit(spark: SparkSession, root: str) -> DataFrame:
    """King's stage with bulbar and arm involvement judged per assessment."""
    return S.with_kings_stage(asof_rows(spark, root), scope="visit").select("id", "kings_c")


def stage_mitos(spark: SparkSession, root: str) -> DataFrame:
    """MiToS stage per assessment."""
    return functional_table(spark, root).select("pid", "fecha_visita", S.mitos_stage().alias("mitos"))


def table_any(spark: SparkSession, root: str) -> DataFrame:
    """Whether anyone shows a bulbar and an arm deficit, three-valued."""
    return S.table_any(functional_table(spark, root))


# -- joins and windows -------------------------------------------------------------------


def join_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient demographics attached to every diagnostic record."""
    clinical = clinical_table(spark, root).select("pid", "fecha_diagnostico")
    patients = patients_table(spark, root).select("pid", "nhc", "cip", "sexo", "fecha_nacimiento")
    return left_join(clinical, patients, ["pid"])


def join_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Assessments aligned to the timeline, dates without one kept."""
    others = [respiratory_table(spark, root), nutrition_table(spark, root)]
    return with_missing_keys(functional_table(spark, root), others, ["pid", "fecha_visita"])


def join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """PEG status of every same-day nutrition visit attached to the timeline."""
    n = nutrition_table(spark, root).select("pid", "fecha_visita", "indicacion_peg", "portador_peg")
    return with_missing_keys(n, [functional_table(spark, root), respiratory_table(spark, root)], ["pid", "fecha_visita"])


def fill_peg_forward(spark: SparkSession, root: str) -> DataFrame:
    """PEG indication and carrier status carried forward per patient."""
    n = nutrition_table(spark, root, keep_ids=True).withColumn("_slice", undated_slices("fecha_visita", "id"))
    order = ["fecha_visita", "_slice", "id", "updated_datetime"]
    filled = fill_forward(n, ["indicacion_peg", "portador_peg"], by=["pid"], order=order, chunk=order[:2])
    return filled.select("id", "pid", "fecha_visita", "indicacion_peg", "portador_peg")


def first_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's earliest timeline date."""
    return K.first_visits(timeline(spark, root))


def filter_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Timeline visits in the year."""
    return K.visits_in_year(timeline(spark, root), year)


def orphan_visits(spark: SparkSession, root: str) -> DataFrame:
    """Timeline patients without a registration row."""
    return A.orphan_visits(timeline(spark, root), patients_table(spark, root))


def duplicate_patient_records(spark: SparkSession, root: str) -> DataFrame:
    """Patients registered more than once."""
    return A.duplicate_patients(patients_table(spark, root))


def link_duplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient keys grouped by shared hospital or health-card numbers."""
    return link_patients(patients_table(spark, root))


def link_misspelt_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient keys that are likely one person under misspelt numbers."""
    return misspelt.link_misspelt_patients(patients_table(spark, root))


def monthly_active_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients seen per calendar month."""
    return A.monthly_active_patients(timeline(spark, root))


def latest_row_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each assessment form row."""
    return latest_versions(raw(spark, root, "esc_val_ela"))


def latest_functional_status(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's most recent scored assessment."""
    return A.latest_status(scored(spark, root))


# -- course of disease ----------------------------------------------------------------------


def patient_milestones(spark: SparkSession, root: str) -> DataFrame:
    """First date of each milestone from diagnosis to death, per patient."""
    return outcomes.milestones(
        clinical_table(spark, root), patients_table(spark, root), functional_table(spark, root), respiratory_table(spark, root), nutrition_table(spark, root)
    )


def care_pathways(spark: SparkSession, root: str) -> DataFrame:
    """Common orders in which patients reach their milestones."""
    return pathways.care_pathways(patient_milestones(spark, root))


def similar_courses(spark: SparkSession, root: str) -> DataFrame:
    """For each patient the ten others with the most similar first year."""
    return courses.similar_courses(scored(spark, root))


def progression_rate(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change of each patient's ALSFRS-R total."""
    return outcomes.progression_rates(scored(spark, root))


def survival_by_phenotype(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier survival after diagnosis for each phenotype."""
    return outcomes.survival_by_phenotype(clinical_table(spark, root), patients_table(spark, root), timeline(spark, root))


def treatment_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each patient was on riluzole, feeding tube and ventilation."""
    return outcomes.treatment_periods(
        clinical_table(spark, root), patients_table(spark, root), functional_table(spark, root), respiratory_table(spark, root), nutrition_table(spark, root)
    )


def survival_factors(spark: SparkSession, root: str) -> DataFrame:
    """How age, sex and phenotype change the risk of dying after diagnosis."""
    return hazards.survival_factors(clinical_table(spark, root), patients_table(spark, root), timeline(spark, root))


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Patients that the yearly first-visit reports have gained or lost since they
    were exported, on 24 February of the next year."""
    visits = revisions.dated_visits(*[raw(spark, root, t) for t in ("esc_val_ela", "fun_res", "datos_antro")], patches(spark, root))
    return revisions.report_revisions(visits, {y: dt.datetime(y + 1, 2, 24, 23, 59, 59) for y in REVISED_YEARS})


def score_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Typed scores that differ from those computed from the items."""
    prepared = R.prepare_functional(raw(spark, root, "esc_val_ela"))
    stated = {f"stated_{c}": F.col(c) for c in ("total", "total_bulbar", "mitos")}
    functional = R.type_functional(prepared.withColumns(stated), keep_ids=True)
    rows = R.peg_status_asof(functional, nutrition_table(spark, root, keep_ids=True), keep=[*R.ITEMS, "kings_r", *stated])
    return outcomes.score_discrepancies(rows, S.deficit_terms(functional))


def peg_need_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast at each assessment of a feeding tube being indicated in a year."""
    return forecast.peg_need_forecast(scored(spark, root), nutrition_table(spark, root), LAST_FORECAST_DAY)


def _release_secret(spark: SparkSession) -> str:
    """The key of all pseudonyms: ``cohortflow.release.secret`` if set, else one that
    the first release draws at random and keeps in the work folder."""
    given = spark.conf.get("cohortflow.release.secret", None)
    if given:
        return given
    folder = work_dir(spark, "release-secret")
    if not versions(spark, folder):
        publish(spark, folder, lambda path: spark.createDataFrame([(secrets.token_hex(32),)], "secret string").write.parquet(path))
    return spark.read.parquet(current(spark, folder)).first()[0]


def research_release(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Pseudonymous patients for researchers, written as a table."""
    released = release.research_release(patients_table(spark, root), clinical_table(spark, root), secret or _release_secret(spark))
    return _publish(spark, root, released, "research-release")


# -- table pipelines ----------------------------------------------------------------------


def clean_patients(spark: SparkSession, root: str) -> DataFrame:
    """Typed demographics, written as a table."""
    return _publish(spark, root, patients_table(spark, root), "patients")


def clean_clinical(spark: SparkSession, root: str) -> DataFrame:
    """Typed diagnostic records, written as a table."""
    return _publish(spark, root, clinical_table(spark, root), "clinical")


def clean_nutrition(spark: SparkSession, root: str) -> DataFrame:
    """Typed nutrition visits, written sorted by patient and date."""
    return _publish(spark, root, nutrition_table(spark, root), "nutrition", ["pid", "fecha_visita"])


def clean_respiratory(spark: SparkSession, root: str) -> DataFrame:
    """Typed respiratory visits, written sorted by patient and date."""
    return _publish(spark, root, respiratory_table(spark, root), "respiratory", ["pid", "fecha_visita"])


def clean_functional(spark: SparkSession, root: str) -> DataFrame:
    """Typed assessments, written as a table."""
    return _publish(spark, root, functional_table(spark, root), "functional")


def followups(spark: SparkSession, root: str) -> DataFrame:
    """The visit timeline, written as a table."""
    return _publish(spark, root, timeline(spark, root), "followups")


def functional_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored assessments, written sorted by patient and date."""
    staging = Staging(spark, "scores")
    stored = _publish(spark, root, scored(spark, root, staging), "functional_scores", ["pid", "fecha_visita"])
    staging.drop_all()
    return stored


REPORT_SCHEMA = {
    "diagnosed": T.StructType(
        [
            T.StructField("pid", T.StringType()),
            T.StructField("nhc", T.IntegerType()),
            T.StructField("cip", T.StringType()),
            T.StructField("fecha_diagnostico", T.DateType()),
        ]
    ),
    "first_visit": T.StructType(
        [
            T.StructField("pid", T.StringType()),
            T.StructField("nhc", T.IntegerType()),
            T.StructField("cip", T.StringType()),
            T.StructField("fecha_visita", T.DateType()),
        ]
    ),
}


def _written(spark: SparkSession, root: str, df: DataFrame, name: str, order_by: list[str]) -> str:
    """Store a report as the next version of what ``name`` holds for ``root``."""
    return publish(spark, dataset_folder(spark, name, root), lambda path: write_report(df, path, order_by))


def _report(spark: SparkSession, root: str, df: DataFrame, name: str, order_by: list[str]) -> DataFrame:
    return read_csv_report(spark, _written(spark, root, df, name, order_by), df.schema)


def cohort_diagnosed(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Patients diagnosed in the year, written as an ordered, headed report."""
    df = K.diagnosed_in(clinical_table(spark, root), patients_table(spark, root), year)
    return _report(spark, root, df, f"report-diagnosed-{year}", ["fecha_diagnostico"])


def cohort_first_visit(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Patients first seen in the year, written as an ordered, headed report."""
    df = K.first_seen_in(timeline(spark, root), patients_table(spark, root), year)
    return _report(spark, root, df, f"report-first-visits-{year}", ["fecha_visita"])


def export_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The diagnosed report written in date order and read back with each
    row's position."""
    df = K.diagnosed_in(clinical_table(spark, root), patients_table(spark, root), year)
    path = _written(spark, root, df, f"report-diagnosed-export-{year}", ["fecha_diagnostico"])
    return read_report(spark, path, REPORT_SCHEMA["diagnosed"])


def cohort_reports_by_year(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Both cohort reports for every year, one folder per report and year; a
    year without patients has none.  With ``year``, only that year's reports are
    written anew, and the folders of other years stay as they are."""
    df = K.reports_by_year(clinical_table(spark, root), timeline(spark, root), patients_table(spark, root))
    if year is not None:
        df = df.where(F.col("year") == year)
    folder = dataset_folder(spark, "report-by-year", root)
    replace_parts(
        spark,
        folder,
        df.schema,
        depth=2,
        write=lambda path: write_report(df, path, ["fecha"], partition_by=["report", "year"]),
        stale=lambda part: year is None or part.endswith(f"/year={year}"),
    )
    return read_parts(spark, folder, "csv", CSV_READ_OPTIONS)


def yearly_cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per year in each cohort report."""
    reports = K.reports_by_year(clinical_table(spark, root), timeline(spark, root), patients_table(spark, root))
    return K.yearly_counts(reports)


# -- reports for other cohorts ----------------------------------------------------------------


def _visits_report(spark: SparkSession, root: str, patients: DataFrame, name: str, year: int) -> DataFrame:
    """Timeline visits in the year of the listed patients (``pid`` and columns to
    show), with hospital and health-card numbers, as an ordered, headed report."""
    visits = K.visits_in_year(timeline(spark, root), year).join(patients, "pid")
    df = left_join(visits, patients_table(spark, root).select("pid", "nhc", "cip"), ["pid"])
    shown = [c for c in patients.columns if c != "pid"]
    return _report(spark, root, df.select("pid", "nhc", "cip", "fecha_visita", *shown), f"report-{name}-{year}", ["fecha_visita", "pid"])


def kennedy_visits_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Visits in the year of patients with an altered Kennedy (SBMA) gene in any
    of their diagnostic records."""
    clinical = R.clean_clinical(raw(spark, root, "datos_clinicos"))
    altered = clinical.where(F.col("estudio_gen_kennedy") == V.ALTERED).select("pid", "estudio_gen_kennedy").distinct()
    return _visits_report(spark, root, altered, "kennedy-visits", year)


def ame_visits_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Visits in the year of patients with a diagnosis of spinal muscular atrophy
    (``AME``), with the date of the first such diagnosis."""
    diagnoses = raw(spark, root, "diagnosticos").where(F.upper(F.trim("enfermedad")) == "AME")
    first = diagnoses.groupBy("pid").agg(F.min(parse_date("fecha_diagnostico")).alias("fecha_diagnostico"))
    return _visits_report(spark, root, first, "ame-visits", year)


def strict_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Release each corrected form only if every one of its corrections finds
    what it corrects; a refused form keeps its earlier output."""
    forms = {t: raw(spark, root, t) for t in ("datos_antro", "fun_res", "datos_clinicos")}
    counts, corrected = A.strict_forms(forms, patches(spark, root), exclusions(spark, root))
    rows = []
    for form in counts.collect():  # one row per form
        released = form["unmatched"] == 0
        stored = _publish(spark, root, corrected[form["form"]], f"corrected-{form['form']}") if released else None
        rows.append((*form, released, stored.count() if released else None))
    return spark.createDataFrame(rows, "form string, corrections long, unmatched long, released boolean, rows long")


# -- the whole refresh -------------------------------------------------------------------------


def registry_build(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Refresh the registry from the raw snapshot: the cleaned tables, the
    timeline, the scored assessments and both yearly reports, each written
    whole (overwrite, committed with ``_SUCCESS``) so that a rerun after a
    stop leaves no partial or doubled dataset.  Later steps read the written
    tables, which cuts lineage and avoids recomputing shared inputs.
    Returns the number of rows written per dataset."""
    written: dict[str, DataFrame] = {}
    staging = Staging(spark, "registry")

    def put(name: str, df: DataFrame, order_by: list[str] | None = None) -> DataFrame:
        written[name] = _publish(spark, root, df, f"registry-{name}", order_by)
        return written[name]

    patients = put("patients", patients_table(spark, root))
    clinical = put("clinical", clinical_table(spark, root))
    nutrition_ids = staging.write(nutrition_table(spark, root, keep_ids=True))
    put("nutrition", nutrition_ids.drop("id", "updated_datetime"), ["pid", "fecha_visita"])
    respiratory = put("respiratory", respiratory_table(spark, root), ["pid", "fecha_visita"])
    assessed = ["id", "updated_datetime", "pid", "fecha_visita", *R.ITEMS, "kings_r"]
    functional_ids = staging.write(functional_table(spark, root, keep_ids=True).select(assessed))
    timeline_df = put("followups", R.followups(functional_ids, respiratory, nutrition_ids))
    put("functional", R.functional_scores(timeline_df, functional_ids, nutrition_ids), ["pid", "fecha_visita"])
    diagnosed, seen = K.diagnosed_in(clinical, patients, year), K.first_seen_in(timeline_df, patients, year)
    written["diagnosed"] = _report(spark, root, diagnosed, f"registry-diagnosed-{year}", ["fecha_diagnostico"])
    written["first_visits"] = _report(spark, root, seen, f"registry-first-visits-{year}", ["fecha_visita"])
    counts = {name: df.count() for name, df in written.items()}
    for stored in (nutrition_ids, functional_ids):
        staging.drop(stored)
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


# -- generic table operators on the registry tables ---------------------------------------------


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostic records without the positional range of gene-test flags
    (``estudio_genetico_c9`` to ``estudio_genetico_sod1``) and the audit
    timestamps, unknown columns kept."""
    df = raw(spark, root, "datos_clinicos")
    return C.drop(df, C.union(C.span("estudio_genetico_c9", "estudio_genetico_sod1"), C.names("created_datetime", "updated_datetime")))


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """The nutrition export under its cleaned column names."""
    return C.rename(raw(spark, root, "datos_antro"), R.NUTRITION_RENAMES)


def transform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Respiratory visits with markers and '' cleared in every column except
    the free-text ones (a complement of a suffix and a name selector)."""
    df = C.rename(raw(spark, root, "fun_res"), R.RESPIRATORY_RENAMES)
    chosen = C.but(C.union(C.ends_with("_cual"), C.names("cumplimiento_cpap"), C.names(*R.AUDIT)))
    return C.transform(df, chosen, lambda c: clean_missing(c, empty=True))


def relocate_columns(spark: SparkSession, root: str) -> DataFrame:
    """The typed diagnostic records in the registry's column order (smoking
    after the phenotypes, family history grouped by condition, onset and gene
    classes and riluzol at the end), with the record id kept first."""
    return R.clean_clinical(raw(spark, root, "datos_clinicos"), exclusions(spark, root), keep_id=True)


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Assessment rows that have a stored patient key and visit date."""
    df = C.rename(raw(spark, root, "esc_val_ela"), R.FUNCTIONAL_RENAMES)
    return row_ops.drop_null_keys(df, ["pid", "fecha_visita"]).select("id", "pid", "fecha_visita")


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed assessments with at least one of the 13 items answered, with
    their raw id."""
    typed = R.type_functional(R.prepare_functional(raw(spark, root, "esc_val_ela")), keep_ids=True, drop_empty=False)
    return row_ops.drop_empty_rows(typed, R.ITEMS).select("id", "pid", "fecha_visita", *R.ITEMS)


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patient keys seen in any cleaned visit table (NULL one key)."""
    functional, respiratory, nutrition = functional_table(spark, root), respiratory_table(spark, root), nutrition_table(spark, root)
    keys = [t.select("pid") for t in (functional, respiratory, nutrition)]
    return keys[0].unionByName(keys[1]).unionByName(keys[2]).distinct()


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The three cleaned visit tables stacked by column name, each row keeping
    its own columns and NULL in the others, repeats kept, with its source."""
    parts = [
        functional_table(spark, root).withColumn("source_table", F.lit("esc_val_ela")),
        respiratory_table(spark, root).withColumn("source_table", F.lit("fun_res")),
        nutrition_table(spark, root).withColumn("source_table", F.lit("datos_antro")),
    ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)


def sort_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    """Nutrition visits sorted by patient and date (NULLs last), written in
    that order and read back with each row's ``position``."""
    df = nutrition_table(spark, root).select("pid", "fecha_visita", "peso", "estatura", "imc", "indicacion_peg", "portador_peg")
    path = _written(spark, root, df, "report-nutrition-sorted", ["pid", "fecha_visita"])
    return read_report(spark, path, df.schema)
