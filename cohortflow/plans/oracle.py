"""DuckDB SQL that states what some registry jobs return, over the raw
tables registered as views under their own names.  Written independently of
the Spark expressions, from the rules the jobs implement; used as tests."""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file (beside this module) that computes the same result.
SQL_FILES = {
    "clean_missing": "missing_markers.sql",
    "clean_integers": "assessment_items_as_integers.sql",
    "clean_booleans": "nutrition_booleans.sql",
    "harmonize_sex": "sex_labels.sql",
    "harmonize_education": "education_levels.sql",
    "delete_rows": "clinical_minus_exclusions.sql",
    "latest_row_versions": "latest_assessment_versions.sql",
    "quarantine_keyless_rows": "keyless_visit_rows.sql",
    "clean_dates": "nutrition_dates.sql",
    "clean_doubles": "nutrition_numbers.sql",
    "onset_pattern": "onset_region.sql",
    "harmonize_employment": "employment_labels.sql",
    "harmonize_gene_result": "gene_results.sql",
    "harmonize_cognition": "cognition_classes.sql",
    "harmonize_phenotype": "phenotype_codes.sql",
    "recode_values": "phenotype_recodes.sql",
    "harmonize_dysphagia": "dysphagia_classes.sql",
    "harmonize_peg_usage": "peg_usage_levels.sql",
    "clean_categories": "category_fields.sql",
    "replace_values": "leap_day_repair.sql",
    "patch_rows": "nutrition_corrections.sql",
    "neuron_involvement": "neuron_involvement_classes.sql",
    "join_patients": "clinical_with_patients.sql",
    "score_alsfrs": "alsfrs_scores.sql",
    "threshold_flags": "threshold_readings.sql",
    "clean_respiratory": "typed_respiratory_visits.sql",
    "clean_nutrition": "typed_nutrition_visits.sql",
    "unmatched_patches": "unmatched_corrections.sql",
    "unparseable_values_audit": "parsed_value_audit.sql",
    "classify_keywords": "genetics_keywords.sql",
    "gene_atxn2": "atxn2_results.sql",
    "gene_kennedy": "kennedy_results.sql",
    "clean_clinical": "typed_clinical_records.sql",
    "scan_table": "stored_assessments.sql",
    "select_columns": "clinical_without_test_flags.sql",
    "rename_columns": "nutrition_renamed.sql",
    "transform_columns": "respiratory_markers_cleared.sql",
    "drop_null_keys": "keyed_assessments.sql",
    "drop_empty_rows": "answered_assessments.sql",
    "impute_bmi": "imputed_bmi.sql",
    "merge_new_snapshot": "latest_assessment_versions.sql",
}


def oracle_queries() -> dict[str, str]:
    pkg = resources.files("cohortflow.plans")
    return {name: (pkg / "sql" / f).read_text(encoding="utf-8") for name, f in SQL_FILES.items()}
