"""Plan checks: library jobs stay JVM-side, and only global aggregates (never
a window or a sort) gather rows into a single partition."""

from __future__ import annotations

import pytest

from cohortflow.plans import jobs

JOBS = [
    jobs.clean_missing_markers, jobs.clean_dates, jobs.classify_keywords, jobs.gene_atxn2, jobs.harmonize_municipality,
    jobs.impute_bmi, jobs.threshold_flags, jobs.score_alsfrs, jobs.stage_kings, jobs.kings_stage_per_visit,
    jobs.join_timeline, jobs.join_fanout, jobs.fill_peg_forward, jobs.first_per_group, jobs.peg_status_asof,
    jobs.latest_row_versions, jobs.patch_nutrition_rows, jobs.unmatched_patches, jobs.orphan_visits,
    jobs.duplicate_patient_records, jobs.monthly_active_patients_approx, jobs.yearly_cohort_counts, jobs.scored,
    jobs.timeline, jobs.patients_table, jobs.clinical_table, jobs.nutrition_table, jobs.respiratory_table,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_global_window(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate(keys=[]" in lines[i - 1], "a single-partition exchange may only feed a global aggregate"
