"""Course of disease against plain Python over small tables and the test data."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from cohortflow.functions import scores as S
from cohortflow.plans import forecast, jobs, outcomes


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_milestones_take_the_earliest_date(spark):
    # made-up patients: A has all tables, B no diagnosis, one row has no patient
    clinical = spark.createDataFrame([("A", day(10), None), ("A", day(5), day(7)), (None, day(1), None)], "pid string, fecha_diagnostico date, fecha_inicio_riluzol date")
    patients = spark.createDataFrame([("A", day(90)), ("B", None)], "pid string, fecha_exitus date")
    functional = spark.createDataFrame([("A", day(3)), ("B", None)], "pid string, fecha_visita date")
    respiratory = spark.createDataFrame([("A", day(20), True, False), ("A", day(15), None, None), ("B", day(8), False, True)], "pid string, fecha_visita date, indicacion_vmni boolean, portador_vmni boolean")
    nutrition = spark.createDataFrame([("A", day(30), day(31), None)] * 2, "pid string, fecha_visita date, fecha_indicacion_peg date, fecha_colocacion_peg date")
    got = {tuple(r) for r in outcomes.milestones(clinical, patients, functional, respiratory, nutrition).collect()}
    assert got == {
        ("A", "diagnosis", day(5), 0),
        ("A", "riluzole", day(7), 2),
        ("A", "first_visit", day(3), -2),
        ("A", "niv_indicated", day(20), 15),
        ("A", "peg_indicated", day(31), 26),
        ("A", "death", day(90), 85),
        ("B", "first_visit", day(8), None),
        ("B", "niv_fitted", day(8), None),
    }


@pytest.mark.parametrize("shift", [0, 400])
def test_progression_is_a_least_squares_slope(spark, shift):
    rows = [("A", 0, 48), ("A", 0, 48), ("A", 0, 46), ("A", 100, 40), ("A", 365, 30), ("B", 5, 20), ("B", 5, 21), ("C", 1, 7), ("C", 9, 7), ("D", 1, None), ("D", 4, 3)]
    scored = spark.createDataFrame([(p, day(d + shift), t) for p, d, t in rows], "pid string, fecha_visita date, alsfrs_total int")
    got = {r.pid: r for r in outcomes.progression_rates(scored).collect()}
    assert set(got) == {"A", "C"}
    slope = np.polyfit([0, 0, 100, 365], [48, 46, 40, 30], 1)[0] * 365.25
    assert got["A"].n_points == 4 and got["A"].points_per_year == pytest.approx(slope, abs=1e-6)
    assert got["C"].points_per_year == 0 and got["C"].last_date == day(9 + shift)


def test_survival_matches_the_product_limit(spark, small_dir):
    clinical, patients = jobs.clinical_table(spark, small_dir), jobs.patients_table(spark, small_dir)
    timeline = jobs.timeline(spark, small_dir)
    diagnosed, died, seen, classes = {}, {}, {}, defaultdict(set)
    for r in clinical.select("pid", "fecha_diagnostico", "fenotipo_al_diagnostico").collect():
        classes[r[0]].add(r[2])
        if r[1]:
            diagnosed[r[0]] = min(r[1], diagnosed.get(r[0], r[1]))
    for dates, table, column, best in ((died, patients, "fecha_exitus", min), (seen, timeline, "fecha_visita", max)):
        for pid, date in table.select("pid", column).where(f"{column} IS NOT NULL").collect():
            dates[pid] = best(date, dates.get(pid, date))
    people = defaultdict(list)
    for pid, start in diagnosed.items():
        end = died.get(pid, seen.get(pid))
        if pid is not None and end is not None and end >= start:
            for phenotype in classes[pid]:
                people[phenotype].append(((end - start).days, pid in died))
    want = {}
    for phenotype, times in people.items():
        alive = 1.0
        for days in sorted({t for t, dead in times if dead}):
            at_risk, deaths = sum(t >= days for t, _ in times), times.count((days, True))
            alive *= 1 - deaths / at_risk
            want[phenotype, days] = (at_risk, deaths, pytest.approx(alive))
    got = {(r[0], r[1]): tuple(r[2:]) for r in outcomes.survival_by_phenotype(clinical, patients, timeline).collect()}
    assert got and got == want


def test_discrepancies_compare_known_scores(spark):
    # made-up assessments, each typed in its own way
    items = ", ".join(f"{c} int" for c in S.ITEMS)
    rows = [
        ("a", "1", False, False, *[4] * 13, "2", " 048", "12", "0"),
        ("b", "1", False, False, *[4] * 13, "", "47", "-", "1"),
        ("b", "1", False, False, *[4] * 13, "", "47", "-", "1"),
        ("b", "2", None, None, *[4] * 13, "4A", "47", "x", None),
    ]
    table = spark.createDataFrame(rows, f"id string, updated_datetime string, indicacion_peg boolean, portador_peg boolean, {items}, kings_r string, stated_total string, stated_total_bulbar string, stated_mitos string")
    got = sorted(map(tuple, outcomes.score_discrepancies(table, S.deficit_terms(table)).collect()))
    assert got == [("a", "1", "kings", "2", "0"), ("b", "1", "mitos", "1", "0"), ("b", "1", "total", "47", "48"), ("b", "2", "kings", "4A", "0")]


def test_forecast_beats_the_overall_share(spark):
    # made-up patients: weight loss leads to a tube within a year, for most
    scored, nutrition = [], []
    for n in range(300):
        loses = n % 3 == 0
        for visit in range(3):
            scored.append((f"p{n}", day(30 * visit), None, 10, 10, 10, 3))
            nutrition.append((f"p{n}", day(30 * visit), False, 70.0 - 8 * visit * loses, 22.0))
        nutrition.append((f"p{n}", day(200), loses != (n % 10 == 0), 60.0, 20.0))
    scores = spark.createDataFrame(scored, "pid string, fecha_visita date, indicacion_peg boolean, alsfrs_bulbar int, alsfrs_gmotor int, alsfrs_resp int, deglucion int")
    visits = spark.createDataFrame(nutrition, "pid string, fecha_visita date, indicacion_peg boolean, peso double, imc double")
    rows = forecast.peg_need_forecast(scores, visits, day(60)).collect()
    assert len(rows) == len({(r.pid, r.fecha_visita) for r in rows}) == 900

    def loss(share) -> float:
        return -sum(math.log(share(r) if r.indicated else 1 - share(r)) for r in rows) / len(rows)

    overall = sum(r.indicated for r in rows) / len(rows)
    assert loss(lambda r: r.probability) < 0.9 * loss(lambda r: overall)
    assert forecast.peg_need_forecast(scores.limit(0), visits, day(60)).count() == 0
    unknown = forecast.peg_need_forecast(scores, visits.where("NOT indicacion_peg"), day(60)).collect()
    assert len(unknown) == 900 and all(0 < r.probability < 0.01 and not r.indicated for r in unknown)
