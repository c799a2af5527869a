"""Stored tables of which a later write replaces only some parts."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cohortflow.operators.versions import merge_delta, read_current, store_snapshot
from cohortflow.plans import jobs
from cohortflow.sources.parts import listed_parts
from cohortflow.sources.store import dataset_folder

SCHEMA = "id string, x string, updated_datetime string"


def bag(df):
    return Counter(map(tuple, df.collect()))


def moved(before: dict, after: dict) -> set:
    return {part for part in before.keys() | after.keys() if before.get(part) != after.get(part)}


def test_a_merge_writes_only_parts_with_changed_keys(spark):
    folder = tempfile.mkdtemp(prefix="merge-") + "/table"
    day = "2022-01-0{} 00:00:00".format
    rows = [(str(n), "old", day(2)) for n in range(100)] + [(None, "old", day(2)), ("5", "older", day(1))]
    store_snapshot(spark.createDataFrame(rows, SCHEMA), folder, parts=8)
    first = listed_parts(spark, folder)[1]
    assert len(first) == 8

    news = [("7", "new", day(3)), ("7", "between", day(2)), ("8", "same time", day(2)), ("9", "older", day(1)), ("10", "no time", None)]
    merged = merge_delta(spark, folder, spark.createDataFrame(news, SCHEMA))
    expected = Counter([(str(n), "old", day(2)) for n in range(100) if n != 7] + [("7", "new", day(3)), (None, "old", day(2))])
    assert bag(merged) == expected
    second = listed_parts(spark, folder)[1]
    assert len(moved(first, second)) == 1

    assert bag(merge_delta(spark, folder, spark.createDataFrame(news, SCHEMA))) == expected
    assert listed_parts(spark, folder)[1] == second

    more = [(None, "new", day(4)), ("100", "unseen", None)]
    assert bag(merge_delta(spark, folder, spark.createDataFrame(more, SCHEMA))) == expected - Counter([(None, "old", day(2))]) + Counter(more)
    assert bag(merged) == expected  # a result handed out stays readable


def test_merging_into_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="merge-") + "/table"
    store_snapshot(spark.createDataFrame([], SCHEMA), folder)
    assert read_current(spark, folder).collect() == []
    row = ("1", "x", "2022-01-01 00:00:00")
    assert bag(merge_delta(spark, folder, spark.createDataFrame([row], SCHEMA))) == Counter([row])


def test_one_year_of_reports_is_replaced_alone(spark, small_dir, monkeypatch):
    every = bag(jobs.cohort_reports_by_year(spark, small_dir))
    folder = dataset_folder(spark, "report-by-year", small_dir)
    before = listed_parts(spark, folder)[1]
    assert bag(jobs.cohort_reports_by_year(spark, small_dir, 2021)) == every
    after = listed_parts(spark, folder)[1]
    assert moved(before, after) == {"report=diagnosed/year=2021", "report=first_visit/year=2021"}

    clinical = jobs.clinical_table
    monkeypatch.setattr(jobs, "clinical_table", lambda *a: clinical(*a).where(F.year("fecha_diagnostico") < 2020))
    left = bag(jobs.cohort_reports_by_year(spark, small_dir, 2021))
    assert left == Counter({row: n for row, n in every.items() if row[:2] != ("diagnosed", 2021)})
