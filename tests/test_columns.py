"""Column selectors, relocation and the cleaned tables' column order."""

from __future__ import annotations

import datetime as dt

from cohortflow.operators import columns as C
from cohortflow.plans import jobs

CLINICAL_ORDER = [
    "pid", "fecha_primera_visita", "fecha_diagnostico", "antecedentes_otros", "historia_familiar",
    "historia_familiar_motoneurona", "historia_familiar_motoneurona_grado", "historia_familiar_alzheimer",
    "historia_familiar_alzheimer_grado", "historia_familiar_parkinson", "historia_familiar_parkinson_grado",
    "historia_familiar_otros", "deterioro_cognitivo", "resultado_estudio_cognitivo", "resultado_estudio_cognitivo_otros",
    "fenotipo_al_diagnostico", "fenotipo_al_exitus", "fenotipo_al_exitus_otro", "fumador", "patron_debilidad_inicial",
    "afectacion_motoneurona_inicial", "predominio_motoneurona_inicial", "estudio_gen_c9", "estudio_gen_sod1",
    "estudio_gen_atxn2", "estudio_gen_kennedy", "estudio_gen_otros", "riluzol", "fecha_inicio_riluzol",
]


def test_selectors(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, Fecha_x int, b_cual int, c int, fecha_y int")
    assert C.starts_with("fecha")(df.columns) == ["Fecha_x", "fecha_y"]
    assert C.span("Fecha_x", "c")(df.columns) == ["Fecha_x", "b_cual", "c"]
    assert C.but(C.union(C.ends_with("_CUAL"), C.names("a")))(df.columns) == ["Fecha_x", "c", "fecha_y"]
    assert C.intersect(C.starts_with("fecha"), C.but(C.names("fecha_y")))(df.columns) == ["Fecha_x"]


def test_relocate_with_anchor_among_moved(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "x int, h_a int, y int, h_a_grado int")
    assert C.relocate(df, C.starts_with("h_a"), after="h_a").columns == ["x", "h_a", "h_a_grado", "y"]
    assert C.relocate(df, "y", before="x").columns == ["y", "x", "h_a", "h_a_grado"]
    assert C.to_end(df, "x").columns == ["h_a", "y", "h_a_grado", "x"]


def test_clean_clinical_column_order(spark, small_dir):
    assert jobs.clinical_table(spark, small_dir).columns == CLINICAL_ORDER


def test_clean_patients_column_order(spark, small_dir):
    assert jobs.patients_table(spark, small_dir).columns == [
        "pid", "nhc", "cip", "sexo", "fecha_nacimiento", "exitus", "fecha_exitus", "estudios", "estudios_otros",
        "situacion_laboral_al_inicio", "situacion_laboral_al_inicio_otro", "ultima_ocupacion_al_inicio", "municipio_residencia",
    ]


def test_union_by_name_keeps_every_row(spark, small_dir):
    stacked = jobs.union_by_name(spark, small_dir)
    parts = [jobs.functional_table(spark, small_dir), jobs.respiratory_table(spark, small_dir), jobs.nutrition_table(spark, small_dir)]
    assert stacked.count() == sum(p.count() for p in parts)


def test_sorted_positions(spark, small_dir):
    rows = jobs.sort_nulls_last(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.pid is None, r.pid or "", r.fecha_visita is None, r.fecha_visita or dt.date.min) for r in rows]
    assert keys == sorted(keys)
