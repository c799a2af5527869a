"""Properties of the operators, checked against brute-force Python versions
on small made-up tables that include NULL keys, ties and a hot patient."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.components import link_patients
from cohortflow.operators.versions import latest_versions
from cohortflow.plans import audits as A
from cohortflow.plans import jobs
from cohortflow.sources.reports import read_report, write_report


def visits(n=600, seed=7):
    """Made-up visits: one hot patient with a third of the rows, NULL pids
    and dates, same-day repeats and NULL flags."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        pid = "hot" if i % 3 == 0 else rnd.choice(["p1", "p2", "p3", None])
        day = None if rnd.random() < 0.1 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(40))
        flag = rnd.choice([True, False, None, None])
        rows.append((f"id{i:04d}", pid, day, flag, rnd.choice([1, 2, None])))
    return rows


def brute_fill(rows):
    by = defaultdict(list)
    for r in rows:
        by[r[1]].append(r)
    out = []
    for group in by.values():
        group.sort(key=lambda r: (r[2] is None, r[2] or dt.date.min, r[0]))
        last = [None, None]
        for r in group:
            vals = []
            for j, v in enumerate((r[3], r[4])):
                if v is not None:
                    last[j] = v
                vals.append(last[j])
            out.append((r[0], r[1], r[2], *vals))
    return Counter(out)


@pytest.fixture(scope="module")
def visit_df(spark):
    return spark.createDataFrame(visits(), "id string, pid string, fecha date, flag boolean, level int")


def test_latest_versions_keeps_one_row_per_key(spark):
    rows = [("a", "x", "2021-01-01 00:00:00"), ("a", "y", "2022-01-01 00:00:00"), ("a", "y", "2022-01-01 00:00:00"), ("b", "z", "2020-05-05 10:00:00")]
    df = spark.createDataFrame(rows, "id string, v string, updated_datetime string")
    assert sorted(map(tuple, latest_versions(df).collect())) == [("a", "y", "2022-01-01 00:00:00"), ("b", "z", "2020-05-05 10:00:00")]


def test_link_patients_matches_union_find(spark):
    # Made-up registrations; 999 is a placeholder number shared by many.
    rows = [("p1", 1, "AAAA1"), ("p2", 1, None), ("p3", 2, "AAAA1"), ("p4", 3, ""), ("p5", 4, ""), ("p6", None, None),
            ("p7", 999, "B"), ("p8", 999, "C"), ("p9", 5, "C"), ("p1", 6, None), ("p10", 6, None), (None, 1, "X")]
    df = spark.createDataFrame(rows, "pid string, nhc int, cip string")
    got = {r.pid: (r.group_id, r.group_size) for r in link_patients(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for pid, nhc, cip in rows:
        if pid is None:
            continue
        find(pid)
        for key in ([f"n{nhc}"] if nhc is not None else []) + ([f"c{cip}"] if cip else []):
            a, b = find(pid), find(key)
            if a != b:
                parent[a] = b
    groups = defaultdict(set)
    for pid, *_ in rows:
        if pid is not None:
            groups[find(pid)].add(pid)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert got == want


def test_monthly_active_within_five_percent(spark, mid_dir):
    timeline = jobs.timeline(spark, mid_dir)
    approx = {r.month: r.patients for r in A.monthly_active_patients(timeline).collect()}
    dated = timeline.where(F.col("pid").isNotNull() & F.col("fecha_visita").isNotNull())
    exact = {r.month: r.n for r in dated.groupBy(F.trunc("fecha_visita", "month").alias("month")).agg(F.count_distinct("pid").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_report_positions_follow_written_order(spark, tmp_path):
    rnd = random.Random(3)
    rows = [(f"p{i}", rnd.choice([None, dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randrange(300))]), rnd.choice(["", " x", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "pid string, fecha date, cip string").repartition(7)
    path = str(tmp_path / "report")
    write_report(df, path, ["fecha"])
    write_report(df, path, ["fecha"])
    back = read_report(spark, path, df.schema).orderBy("position").collect()
    assert [r.position for r in back] == list(range(1, len(rows) + 1))
    dates = [r.fecha for r in back]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated) and dates[len(dated):] == [None] * (len(rows) - len(dated))
    assert Counter((r.pid, r.fecha, r.cip) for r in back) == Counter(rows)


def test_followups_are_unique(spark, small_dir):
    timeline = jobs.timeline(spark, small_dir)
    assert timeline.count() == timeline.distinct().count()


def test_value_audit_counts_add_up(spark, small_dir):
    tables = {t: jobs.raw(spark, small_dir, t) for t in ("pacientes", "datos_clinicos", "datos_antro", "fun_res", "esc_val_ela")}
    kept = A.kept_rows(tables, jobs.patches(spark, small_dir), jobs.exclusions(spark, small_dir))
    stored = []
    audit = A.value_audit(kept, lambda cells: stored.extend(cells.collect())).collect()
    assert all(r.n_null + r.n_marker + r.n_rejected + r.n_valid == r.n_rows for r in audit)
    rejected = Counter((r.table_name, r.column_name) for r in stored)
    assert rejected == Counter({(r.table_name, r.column_name): r.n_rejected for r in audit if r.n_rejected})
    by_table = {r.table_name: r.n_rows for r in audit}
    assert by_table["esc_val_ela"] == tables["esc_val_ela"].dropna(subset=["pid", "fecha_visita_esc_val_ela"]).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_patients_on_registry_tables(spark, data_root, scale):
    patients = jobs.patients_table(spark, str(data_root / scale))
    rows = [(r.pid, r.nhc, r.cip) for r in patients.select("pid", "nhc", "cip").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, nhc, cip in rows:
        if pid is None:
            continue
        find(("p", pid))
        for key in ([("n", nhc)] if nhc is not None else []) + ([("c", cip)] if cip else []):
            a, b = find(("p", pid)), find(key)
            if a != b:
                parent[a] = b
    groups = defaultdict(set)
    for pid, *_ in rows:
        if pid is not None:
            groups[find(("p", pid))].add(pid)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.pid: (r.group_id, r.group_size) for r in link_patients(patients).collect()}
    assert got == want


def test_latest_status_is_each_patients_last_date(spark, small_dir):
    scored = jobs.scored(spark, small_dir).collect()
    last = {}
    for r in scored:
        if r.fecha_visita is not None:
            last[r.pid] = max(last.get(r.pid, r.fecha_visita), r.fecha_visita)
    want = Counter((r.pid, r.fecha_visita, r.portador_peg, r.alsfrs_total, r.kings_c, r.mitos) for r in scored if r.fecha_visita is not None and r.fecha_visita == last[r.pid])
    assert Counter(map(tuple, A.latest_status(jobs.scored(spark, small_dir)).collect())) == want
