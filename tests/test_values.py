"""Value cases of the column-cleaning expressions and harmonisations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow.functions import harmonize as H
from cohortflow.functions import scores as S
from cohortflow.functions.cleaning import (
    clean_missing,
    parse_date,
    parse_double,
    parse_int,
    parse_yes_no,
    recode,
)
from cohortflow.functions.vocab import PHENOTYPE_RECODE


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_clean_missing(spark):
    assert apply(spark, clean_missing, ["-", "NS/NC", "ns/nc", "", " -", None]) == [None, None, "ns/nc", "", " -", None]
    assert apply(spark, lambda c: clean_missing(c, empty=True), [""]) == [None]


def test_dates(spark):
    d = dt.date
    values = ["03-12-2021", "3-2-2021", "03-12-20219", "23-10-20020", "22-11-202", "20-07-3018",
              "99-99-9999", "29-02-2015", "14", "", None, "2021-03-15", "15/03/2021", "31-04-2021", "01-01-0000", " 5- 6- 2020x"]
    assert apply(spark, parse_date, values) == [
        d(2021, 12, 3), d(2021, 2, 3), d(2021, 12, 3), d(2002, 10, 23), d(202, 11, 22), d(3018, 7, 20),
        None, None, None, None, None, None, None, None, None, d(2020, 6, 5),
    ]


def test_booleans(spark):
    assert apply(spark, parse_yes_no, ["Sí", "No", "Si", "sí", "Sí", " No", None]) == [True, False, None, None, None, None, None]


def test_integers(spark):
    assert apply(spark, parse_int, [" 4 ", "007", "4.0", "3000000000", "-1", "5", "1e1", "4 4", "+4", "", "-"]) == [
        4, 7, None, None, -1, 5, None, None, None, None, None]


def test_doubles(spark):
    assert apply(spark, parse_double, ["70.5", "1e2", "1,5", "17/7", " 171 ", "70 kg", "7O", "Inf", "NaN", "1d", "0x1A", ".5", "0"]) == [
        70.5, 100.0, None, None, 171.0, None, None, None, None, None, None, 0.5, 0.0]


def test_recode_passes_unlisted(spark):
    assert apply(spark, lambda c: recode(c, PHENOTYPE_RECODE), ["Flail arm", "Paralisis bulbar progresiva", "", None]) == ["Flail-Arm", "Paralisis bulbar progresiva", "", None]


@pytest.mark.parametrize(
    "fn, values, expected",
    [
        (H.sex, ["Hombre", "Mujer", "hombre", "MUJER", "Otro", "", "-"], ["Male", "Female", None, None, None, None, None]),
        (H.education, ["Universidad", "Doctorado", "Master", "primarios completos", "Otro"], ["Universitarios", "Doctorado", None, None, "Otros"]),
        (H.employment, ["Parado", "Jubilado", "", "NS/NC"], ["En paro (sin subsidio)", "Jubilado", None, None]),
        (H.gene_result, ["Normal", "normal", "Pendiente", "Alterado"], ["Normal", None, None, "Alterado"]),
        (H.municipality, ["L' HOSPITALET", "L' A L' B", "GAVÀ", "L'X L'\tB", "", "-", "FERROL (2)", "ÇÈÉ"],
         ["L'HOSPITALET", "L'A L' B", "GAVA", "L'X L'B", "", None, "FERROL", "CEE"]),
        (H.cognition, ["Demencia frontotemporal", "No realizado", "Normal"], ["DFT", None, "Normal"]),
        (H.dysphagia, ["Sí sólidos", "Si solidos", "No", "Sí líquidos y sólidos"], ["Solidos", None, "No", "Mixta"]),
        (H.peg_usage, ["NutricionCompleta", "Hidratación", "Hidratacion"], ["Nutricion completa", None, "Hidratacion"]),
    ],
)
def test_harmonize(spark, fn, values, expected):
    assert apply(spark, fn, values) == expected


@pytest.mark.parametrize(
    "text, region, involvement, predominance",
    [
        ("BMN@PREDOMINIO LMN@EEII", "MMII", "MNS+MNI", "MNI"),
        ("BULBAR@UMN@MMSS", "MMSS", "MNS", "MNS"),
        ("LMN@X@Y@MMSS", None, "MNI", "MNI"),
        ("mmss@ MMII", None, None, None),
        ("UMN@INICIO GENERALIZADO", "MMSS+MMII", "MNS", "MNS"),
        ("-", None, None, None),
    ],
)
def test_onset_rules(spark, text, region, involvement, predominance):
    assert apply(spark, lambda c: H.onset_pattern(H.onset_parts(c)), [text]) == [region]
    assert apply(spark, lambda c: H.neuron_involvement(H.onset_parts(c)), [text]) == [involvement]
    assert apply(spark, lambda c: H.neuron_predominance(H.onset_parts(c)), [text]) == [predominance]


@pytest.mark.parametrize(
    "text, atxn2, kennedy",
    [
        ("KENNEDY POSITIVO@atxn2 normal", "Normal", "Normal"),
        ("ATXN2 intermedio@SOD1 NORMAL", "Alterado", None),
        ("ATXN2 ANORMAL@Kennedy positivo", None, "Alterado"),
        ("kennedy negativo", None, None),
        ("ATXN2_NORMAL", None, None),
        ("ATXN2: INTERMEDIA 27 repeticiones", "Alterado", None),
        (None, None, None),
    ],
)
def test_gene_rules(spark, text, atxn2, kennedy):
    assert apply(spark, H.gene_atxn2, [text]) == [atxn2]
    assert apply(spark, H.gene_kennedy, [text]) == [kennedy]


def test_bmi(spark):
    df = spark.createDataFrame([(None, 70.0, 175.0), (21.234, 70.0, 175.0), (None, 70.0, 0.0), (None, None, 175.0)], "imc double, peso double, estatura double")
    assert [r[0] for r in df.select(S.bmi("imc", "peso", "estatura")).collect()] == [22.86, 21.234, None, None]


def test_threshold_flags(spark):
    assert apply(spark, lambda c: H.below_threshold(c, "<60"), ["<60", "55", "< 60", "<60 ", None]) == [True, False, False, False, None]
