"""Patients with very many visits: results stay, and the work is divided."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cohortflow.operators.joins import left_join, with_missing_keys
from cohortflow.plans.audits import latest_status


def test_missing_keys_equal_a_left_join_of_all_keys(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), (None, 2, "z"), ("b", None, "w")], "k string, d int, v string")
    other = spark.createDataFrame([("a", 1), (None, 2), (None, None), ("c", 3), ("c", 3)], "k string, d int")
    keys = rows.select("k", "d").unionByName(other).distinct()
    got, want = with_missing_keys(rows, [other], ["k", "d"]), left_join(keys, rows, ["k", "d"])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_latest_status_shuffles_only_what_may_be_latest(spark):
    # made-up scores: equal and different rows on the latest day, a missing pid, undated rows
    rows = [("a", 1, 40), ("a", 3, 30), ("a", 3, 30), ("a", 3, 29), ("a", None, 9), (None, 2, 20), (None, 1, 21), ("b", None, 8)]
    scored = spark.createDataFrame(
        [(p, d and dt.date(2020, 1, d), None, t, "1", 0) for p, d, t in rows],
        "pid string, fecha_visita date, portador_peg boolean, alsfrs_total int, kings_c string, mitos int",
    )
    latest = latest_status(scored)
    assert Counter((r.pid, r.alsfrs_total) for r in latest.collect()) == {("a", 30): 2, ("a", 29): 1, (None, 20): 1}
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("WindowGroupLimit") == 2
