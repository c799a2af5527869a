"""Spark jobs against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from cohortflow.plans import jobs
from cohortflow.plans.oracle import oracle_queries

TABLES = ("pacientes", "datos_clinicos", "datos_antro", "fun_res", "esc_val_ela", "patches", "exclusions")

JOBS = {
    "clean_missing": jobs.clean_missing_markers,
    "clean_integers": jobs.clean_integers,
    "clean_booleans": jobs.clean_booleans,
    "clean_dates": jobs.clean_dates,
    "clean_doubles": jobs.clean_doubles,
    "harmonize_sex": jobs.harmonize_sex,
    "harmonize_education": jobs.harmonize_education,
    "delete_rows": jobs.delete_excluded,
    "latest_row_versions": jobs.latest_row_versions,
    "quarantine_keyless_rows": jobs.quarantine_keyless_rows,
    "classify_tokens": jobs.classify_tokens,
    "onset_pattern": jobs.onset_pattern,
    "followups": jobs.followups,
    "first_per_group": jobs.first_per_group,
    "cohort_diagnosed": jobs.cohort_diagnosed,
    "cohort_first_visit": jobs.cohort_first_visit,
    "yearly_cohort_counts": jobs.yearly_cohort_counts,
    "table_any": jobs.table_any,
    "stage_mitos": jobs.stage_mitos,
    "harmonize_employment": jobs.harmonize_employment,
    "harmonize_gene_result": jobs.harmonize_gene_result,
    "harmonize_cognition": jobs.harmonize_cognition,
    "harmonize_phenotype": jobs.harmonize_phenotype,
    "recode_values": jobs.recode_values,
    "harmonize_dysphagia": jobs.harmonize_dysphagia,
    "harmonize_peg_usage": jobs.harmonize_peg_usage,
    "clean_categories": jobs.clean_categories,
    "replace_values": jobs.repair_leap_day,
    "patch_rows": jobs.patch_nutrition_rows,
    "neuron_involvement": jobs.neuron_involvement,
    "neuron_predominance": jobs.neuron_predominance,
    "duplicate_patient_records": jobs.duplicate_patient_records,
    "join_patients": jobs.join_patients,
    "orphan_visits": jobs.orphan_visits,
    "join_fanout": jobs.join_fanout,
    "join_timeline": jobs.join_timeline,
    "fill_forward": jobs.fill_peg_forward,
    "peg_status_asof": jobs.peg_status_asof,
    "score_alsfrs": jobs.score_alsfrs,
    "stage_kings": jobs.stage_kings,
    "kings_stage_per_visit": jobs.kings_stage_per_visit,
    "threshold_flags": jobs.threshold_flags,
    "empty_assessments": jobs.empty_assessments,
    "functional_scores": jobs.functional_scores,
    "latest_functional_status": jobs.latest_functional_status,
    "clean_functional": jobs.clean_functional,
    "clean_respiratory": jobs.clean_respiratory,
    "clean_nutrition": jobs.clean_nutrition,
    "filter_year": jobs.filter_year,
    "cohort_reports_by_year": jobs.cohort_reports_by_year,
    "registry_build": jobs.registry_build,
    "unmatched_patches": jobs.unmatched_patches,
    "unparseable_values_audit": jobs.unparseable_values_audit,
    "classify_keywords": jobs.classify_keywords,
    "gene_atxn2": jobs.gene_atxn2,
    "gene_kennedy": jobs.gene_kennedy,
    "clean_clinical": jobs.clean_clinical,
    "scan_table": jobs.scan_table,
    "select_columns": jobs.select_columns,
    "rename_columns": jobs.rename_columns,
    "transform_columns": jobs.transform_columns,
    "drop_null_keys": jobs.drop_null_keys,
    "drop_empty_rows": jobs.drop_empty_rows,
    "distinct_keys": jobs.distinct_keys,
    "impute_bmi": jobs.impute_bmi,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(folder) / (t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(set(oracle_queries()) & set(JOBS)))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, scale):
    folder = str(data_root / scale)
    want = _bag(_duck(folder, oracle_queries()[name]))
    got = _bag(JOBS[name](spark, folder).collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
