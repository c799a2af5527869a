"""Registry jobs over a few made-up form rows, with the rows they must return."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow.plans import jobs
from cohortflow.plans import audits as A

ADDED, EDITED = "2021-05-01 09:00:00", "2021-05-02 09:00:00"


@pytest.fixture
def registry(spark, small_dir, tmp_path):
    """Writes raw tables in the forms' own columns; cells that are not given are NULL."""

    def write(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            schema = spark.read.parquet(f"{small_dir}/{name}.parquet").schema
            forms = {"id": "", "created_datetime": ADDED, "updated_datetime": EDITED} if "created_datetime" in schema.names else {}
            table = [tuple(({**forms, **row}).get(c) for c in schema.names) for row in rows]
            spark.createDataFrame(table, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def patch(n: int, table: str, row: str, column: str, value: str | None, day: int) -> dict:
    return {"patch_id": n, "table_name": table, "row_id": row, "column_name": column, "value": value, "noted_at": dt.datetime(2023, 3, day)}


def shown(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_nutrition_corrections_and_types(spark, registry):
    visit = "fecha_visita_datos_antro"
    root = registry(
        datos_antro=[
            {"id": "a", "pid": "p1", visit: "99-99-9999", "peso": "70", "estatura": "175", "uso_peg": "NutricionCompleta"},
            {"id": "b", "pid": "p1", visit: "3-2-2021", "peso": "7O", "imc_actual": "21.504", "fecha_indicacion_peg": "29-02-2015", "disfagia": "Sí líquidos"},
            {"id": "c", "pid": "-", visit: "", "peso": "70,5", "portador_peg": "Sí", "motivo_indicacion_disfagia": "TRUE", "fecha_colocacion_peg": "31-04-2021"},
            {"id": "d", "pid": None, visit: "01-01-2021"},
            {"id": "e", "pid": "p2", visit: None},
        ],
        patches=[
            patch(1, "datos_antro", "a", "fecha_visita", None, 1),  # sets NULL
            patch(2, "datos_antro", "b", "peso", "60", 2),  # corrected again the next day
            patch(3, "datos_antro", "b", "peso", "61", 3),
            patch(4, "datos_antro", "b", "unknown", "1", 3),
            patch(5, "fun_res", "c", "peso", "1", 3),  # another form
            patch(6, "datos_antro", "x", "peso", "1", 3),
        ],
    )
    patched = jobs.patch_nutrition_rows(spark, root)
    assert shown(patched, "id", "fecha_visita", "peso") == [("a", None, "70"), ("b", "3-2-2021", "61"), ("c", "", "70,5"), ("d", "01-01-2021", None), ("e", None, None)]
    clean = jobs.clean_nutrition(spark, root)
    assert shown(clean, "pid", "fecha_visita", "peso", "imc", "fecha_indicacion_peg", "disfagia", "uso_peg", "portador_peg", "motivo_indicacion_disfagia", "fecha_colocacion_peg") == [
        ("p1", None, 70.0, 22.86, None, None, "Nutricion completa", None, None, None),
        ("p1", dt.date(2021, 2, 3), 61.0, 21.504, dt.date(2015, 2, 28), "Liquidos", None, None, None, None),
        (None, None, None, None, None, None, None, True, True, None),
    ]
    assert not {"id", "created_datetime", "updated_datetime"} & set(clean.columns)


def test_respiratory_free_text_keeps_its_markers(spark, registry):
    root = registry(
        fun_res=[
            {"id": "a", "pid": "p1", "fecha_visita_fun_res": "01-02-2020", "pcf": "<60", "sao2_media": "-", "complicacion_vmni_cual": "-", "cumplimiento_cpap": "NS/NC", "portador_vmni": "Sí"},
            {"id": "b", "pid": "p1", "fecha_visita_fun_res": "02-02-2020", "pcf": "", "sao2_media": "91", "complicacion_vmni_cual": "", "cumplimiento_cpap": "good", "odi3": "17/7"},
            {"id": "c", "pid": None, "fecha_visita_fun_res": "02-02-2020"},
        ],
        patches=[patch(1, "fun_res", "b", "odi3", None, 1)],
    )
    columns = ["fecha_visita", "pcf", "pcf_por_debajo_del_umbral", "sao2_media", "sao2_media_por_debajo_del_umbral", "complicacion_vmni_cual", "cumplimiento_cpap", "portador_vmni", "odi3"]
    assert shown(jobs.clean_respiratory(spark, root), *columns) == [
        (dt.date(2020, 2, 1), "<60", True, None, None, "-", "NS/NC", True, None),
        (dt.date(2020, 2, 2), None, None, "91", False, "", "good", None, None),
    ]


def test_diagnosed_cohort_with_double_missing_and_excluded_patients(spark, registry):
    date = "fecha_diagnostico_ELA"
    root = registry(
        datos_clinicos=[
            {"id": "a", "pid": "twice", date: "05-03-2022"},
            {"id": "b", "pid": "excluded", date: "06-03-2022"},
            {"id": "c", "pid": "unregistered", date: "1-1-2022"},
            {"id": "d", "pid": "-", date: "31-12-2022"},
            {"id": "e", "pid": "twice", date: "01-01-2023"},
            {"id": "f", "pid": "late", date: "31-04-2022"},
        ],
        pacientes=[{"id": "1", "pid": "twice", "nhc": "10", "cip": "A"}, {"id": "2", "pid": "twice", "nhc": "x1", "cip": "B"}, {"id": "3", "pid": "excluded", "nhc": "3"}],
        exclusions=[{"pid": "excluded"}, {"pid": "excluded"}, {"pid": "nobody"}],
    )
    assert shown(jobs.cohort_diagnosed(spark, root), "pid", "nhc", "cip", "fecha_diagnostico") == [
        ("twice", 10, "A", dt.date(2022, 3, 5)),
        ("twice", None, "B", dt.date(2022, 3, 5)),
        ("unregistered", None, None, dt.date(2022, 1, 1)),
        (None, None, None, dt.date(2022, 12, 31)),
    ]
    assert shown(jobs.delete_excluded(spark, root), "id") == [(i,) for i in "acdef"]


def test_plain_table_jobs(spark, registry):
    visit = "fecha_visita_datos_antro"
    root = registry(
        esc_val_ela=[{"id": "a", "pid": " p ", "lenguaje": "4.0"}, {"id": "b", "pid": "q", "fecha_visita_esc_val_ela": "", "lenguaje": "-"}],
        datos_antro=[{"id": "a", "pid": "p", visit: "29-02-2015", "fecha_indicacion_peg": "29-02-2016", "imc_actual": "29-02-2015"}],
    )
    scanned = jobs.scan_table(spark, root)
    assert shown(scanned, "id", "pid", "lenguaje", "total", "created_datetime") == [("a", " p ", "4.0", None, ADDED), ("b", "q", "-", None, ADDED)]
    assert {t for _, t in scanned.dtypes} == {"string"}
    assert shown(jobs.drop_null_keys(spark, root), "id", "fecha_visita") == [("b", "")]
    renamed = jobs.rename_columns(spark, root)
    assert shown(renamed, "id", "fecha_visita", "imc") == [("a", "29-02-2015", "29-02-2015")] and visit not in renamed.columns
    repaired = jobs.repair_leap_day(spark, root)
    assert shown(repaired, *[c for c in repaired.columns if c in (visit, "fecha_visita", "fecha_indicacion_peg")]) == [("28-02-2015", "29-02-2016")]


def test_an_empty_excluded_key_finds_its_record(spark, registry):
    root = registry(datos_clinicos=[{"id": "a", "pid": ""}, {"id": "b", "pid": "-"}, {"id": "c", "pid": "p"}], exclusions=[{"pid": ""}, {"pid": "-"}], datos_antro=[], fun_res=[], patches=[])
    forms = {t: jobs.raw(spark, root, t) for t in ("datos_antro", "fun_res", "datos_clinicos")}
    counts, corrected = A.strict_forms(forms, jobs.patches(spark, root), jobs.exclusions(spark, root))
    assert ("datos_clinicos", 2, 1) in {tuple(r) for r in counts.collect()}
    assert shown(corrected["datos_clinicos"], "id") == [("b",), ("c",)]
