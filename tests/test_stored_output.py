"""Stored output of jobs that run again, over the same or other tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.text import fold_ascii
from cohortflow.operators.rows import delete_rows, patch_rows
from cohortflow.operators.versions import latest_versions, merge_delta, read_current, store_snapshot
from cohortflow.plans import audits as A
from cohortflow.plans import jobs
from cohortflow.sources.store import current, dataset_folder


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_earlier_results_stay_readable(spark, small_dir, mid_dir):
    first = jobs.clean_patients(spark, mid_dir)
    expected = jobs.patients_table(spark, mid_dir).count()
    jobs.clean_patients(spark, small_dir)
    again = jobs.clean_patients(spark, mid_dir)
    assert first.count() == again.count() == expected


def test_yearly_reports_hold_only_their_own_tables(spark, small_dir, mid_dir):
    jobs.cohort_reports_by_year(spark, mid_dir)
    reports = jobs.cohort_reports_by_year(spark, small_dir)
    counts = jobs.yearly_cohort_counts(spark, small_dir).collect()
    assert reports.select("report", "year").distinct().count() == sum((r[1] > 0) + (r[2] > 0) for r in counts)


def test_merge_follows_the_newest_snapshot(spark, small_dir, mid_dir):
    for root in (mid_dir, small_dir, small_dir):
        table = jobs.raw(spark, root, "esc_val_ela")
        old = F.col("updated_datetime") < "2022-07-01"
        folder = dataset_folder(spark, "merge-test", "shared")
        store_snapshot(table.where(old), folder)
        merge_delta(spark, folder, table.where(~old))
    assert bag(read_current(spark, folder)) == bag(latest_versions(table))


def test_a_stopped_run_leaves_the_earlier_version(spark, small_dir):
    jobs.clean_functional(spark, small_dir)
    folder = dataset_folder(spark, "functional", small_dir)
    before = current(spark, folder)
    spark._jvm.org.apache.hadoop.fs.FileSystem.get(spark._jsc.hadoopConfiguration()).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/v=999999"))
    assert current(spark, folder) == before
    jobs.clean_functional(spark, small_dir)
    assert current(spark, folder).endswith("v=1000000")


def test_strict_corrections_fail_when_they_cannot_apply(spark):
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "id string, x string")
    fix = "row_id string, column_name string, value string, noted_at int, patch_id int"
    good = spark.createDataFrame([("a", "x", "9", 1, 1)], fix)
    assert bag(patch_rows(rows, good, strict=True)) == Counter([("a", "9"), ("b", "2")])
    for wrong in (("c", "x", "9", 1, 1), ("a", "y", "9", 1, 1)):
        with pytest.raises(ValueError, match="cannot apply"):
            patch_rows(rows, spark.createDataFrame([wrong], fix), strict=True)
    with pytest.raises(ValueError, match="no row"):
        delete_rows(rows, spark.createDataFrame([("z",)], "id string"), "id", strict=True)


def test_forms_are_released_only_if_all_corrections_apply(spark, small_dir):
    found = {r.form: r for r in jobs.strict_corrections(spark, small_dir).collect()}
    assert set(found) >= {"datos_antro", "fun_res", "datos_clinicos"}
    patches = jobs.patches(spark, small_dir).collect()
    for form in ("datos_antro", "fun_res"):
        assert found[form].corrections == sum(p.table_name == form for p in patches)
        assert found[form].released == (found[form].unmatched == 0) == (found[form].rows is not None)


def test_keyless_rows_keep_every_column(spark, small_dir):
    tables = {t: jobs.raw(spark, small_dir, t) for t in ("esc_val_ela", "fun_res", "datos_antro")}
    assert {c for df in tables.values() for c in df.columns} <= set(A.keyless_rows(tables).columns)


def test_folding_equals_the_transliteration(spark):
    transliterate = spark._jvm.com.ibm.icu.text.Transliterator.getInstance("Latin-ASCII").transliterate
    texts = [f"x{chr(c)}y" for low, high in ((0xA1, 0x24F), (0x1E00, 0x1EFF), (0x2010, 0x2060)) for c in range(low, high)] + ["Café ñ", "Ж́ €‰"]
    folded = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold_ascii(F.col("t")).alias("f")).collect()
    assert [(r.t, r.f) for r in folded if r.f != transliterate(r.t)] == []
