"""Treatment periods, survival factors and report revisions against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.plans import hazards, jobs, outcomes, revisions


def day(n: int | None) -> dt.date | None:
    return None if n is None else dt.date(2020, 1, 1) + dt.timedelta(n)


def test_treatment_periods_equal_going_day_by_day(spark):
    rng = random.Random(1)
    pids = [*"ABCDEFGHIJ", None]
    some = lambda: rng.choice([None, *range(60)])
    flag = lambda: rng.choice([None, True, False])
    clinical = [(rng.choice(pids), some()) for _ in range(8)]
    patients = [(p, rng.choice([None, None, 45, 30])) for p in pids] * 2
    functional = [(rng.choice(pids), some()) for _ in range(20)]
    respiratory, nutrition = ([(rng.choice(pids), some(), flag()) for _ in range(50)] for _ in range(2))

    expected = set()
    for p in pids[:-1]:
        starts = [d for q, d in clinical if q == p and d is not None]
        deaths = [d for q, d in patients if q == p and d is not None]
        visits = [r[1] for r in [*functional, *respiratory, *nutrition] if r[0] == p and r[1] is not None]
        if not deaths and not visits:
            continue
        last, runs = min(deaths) if deaths else max(visits), []

        def known(rows, today):
            told = [(d, v) for q, d, v in rows if q == p and d is not None and d <= today and v is not None]
            return max(told)[1] if told else False

        for today in range(last + 1):
            state = (bool(starts) and min(starts) <= today, known(nutrition, today), known(respiratory, today))
            if runs and runs[-1][2] == state and runs[-1][1] == today - 1:
                runs[-1][1] = today
            elif any(state):
                runs.append([today, today, state])
        expected |= {(p, day(a), day(b), *state) for a, b, state in runs}

    def table(rows, schema):
        return spark.createDataFrame([(r[0], day(r[1]), *r[2:]) for r in rows], schema)

    found = outcomes.treatment_periods(
        table(clinical, "pid string, fecha_inicio_riluzol date"),
        table(patients, "pid string, fecha_exitus date"),
        table(functional, "pid string, fecha_visita date"),
        table(respiratory, "pid string, fecha_visita date, portador_vmni boolean"),
        table(nutrition, "pid string, fecha_visita date, portador_peg boolean"),
    ).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 10


def test_survival_factors_maximise_the_likelihood(spark):
    # made-up patients: everyone is followed, some die on equal days
    rng = random.Random(2)
    rows = []
    for n in range(120):
        male, phenotype, age = rng.random() < 0.5, rng.choice(["Spinal", "Spinal", "Bulbar", "PBP"]), rng.randrange(9000, 32000)
        days = int(1 + rng.expovariate(0.02 * math.exp(0.3 * male + age / 36525)))
        rows.append((f"p{n}", days, rng.random() < 0.7, male, phenotype, age))
    patients = spark.createDataFrame([(p, "Male" if m else "Female", day(0) - dt.timedelta(a), day(d) if dead else None) for p, d, dead, m, _, a in rows] + [("x", None, day(0), None)], "pid string, sexo string, fecha_nacimiento date, fecha_exitus date")
    clinical = spark.createDataFrame([(p, day(0), t) for p, _, _, _, t, _ in rows] * 2 + [("x", day(0), "PBP")], "pid string, fecha_diagnostico date, fenotipo_al_diagnostico string")
    visits = spark.createDataFrame([(p, day(d)) for p, d, *_ in rows] + [("x", day(9))], "pid string, fecha_visita date")
    found = hazards.survival_factors(clinical, patients, visits).collect()
    assert [(r.factor, r.level) for r in found[:2]] == [("age", "decade"), ("sex", "Male")]
    levels = [r.level for r in found[2:]]
    assert set(levels) == {"Bulbar", "PBP"} and found[0].patients == 120
    assert found[1].patients == sum(r[3] for r in rows)

    x = np.array([[a / 3652.5, m, *(t == level for level in levels)] for _, _, _, m, t, a in rows], float)
    days, dead = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])

    def likelihood(beta):
        return sum(x[i] @ beta - math.log(np.exp(x[days >= days[i]] @ beta).sum()) for i in np.flatnonzero(dead)) - beta @ beta / 2

    beta, h = np.log([r.hazard_ratio for r in found]), 1e-3
    step = np.eye(len(beta)) * h
    assert all(abs(likelihood(beta + s) - likelihood(beta - s)) / (2 * h) < 1e-3 for s in step)
    second = [[(likelihood(beta + a + b) - likelihood(beta + a - b) - likelihood(beta - a + b) + likelihood(beta - a - b)) / (4 * h * h) for b in step] for a in step]
    errors = np.sqrt(np.diag(np.linalg.inv(-np.array(second))))
    assert np.log([r.high for r in found]) == pytest.approx(beta + 1.96 * errors, rel=1e-3)
    assert hazards.survival_factors(clinical.limit(0), patients, visits).count() == 0


def test_corrections_count_from_the_time_they_were_noted(spark):
    # made-up form rows: two versions of one form, and a form corrected twice
    rows = [("a", "p", "01-02-2019", "2019-01-01", "2019-01-05"), ("a", "p", "01-03-2019", "2019-01-01", "2019-06-01"), ("b", "q", "01-02-2019", "2019-01-01", "2019-01-01")]
    visits = spark.createDataFrame([(i, p, d, c + " 00:00:00", u + " 00:00:00") for i, p, d, c, u in rows], "id string, pid string, fecha string, created_datetime string, updated_datetime string")
    patches = spark.createDataFrame(
        [(1, "x", "b", "fecha_visita", None, dt.datetime(2019, 3, 1)), (2, "x", "b", "fecha_visita", "05-05-2019", dt.datetime(2019, 4, 1)), (3, "x", "a", "peso", "1", dt.datetime(2019, 4, 1))],
        "patch_id long, table_name string, row_id string, column_name string, value string, noted_at timestamp",
    )
    spans = revisions.correct_over_time(revisions.version_spans(visits), patches, {"fecha_visita": "fecha"}).collect()
    assert sorted((r.id, r.since[:10], r.until and r.until[:10], r.fecha) for r in spans) == [
        ("a", "2019-01-01", "2019-06-01", "01-02-2019"),
        ("a", "2019-06-01", None, "01-03-2019"),
        ("b", "2019-01-01", "2019-03-01", "01-02-2019"),
        ("b", "2019-03-01", "2019-04-01", None),
        ("b", "2019-04-01", None, "05-05-2019"),
    ]
