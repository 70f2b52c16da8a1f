"""Every job with a reference query returns the same rows as DuckDB over the same tables."""

import importlib

import pytest

from tests.helpers import assert_same, data_dir, duck

FEATURE_JOBS = [
    "clean_admissions",
    "cleaning_audit",
    "stay_durations",
    "readmission_flags",
    "first_services",
    "procedure_diagnosis_counts",
    "medication_counts",
    "medication_timing",
    "total_medication_delay",
    "negative_duration_audit",
    "drg_scores",
    "service_error_admissions",
    "admission_features",
    "base_dataset",
    "base_dataset_drop_missing_drg",
    "feature_preview",
    "feature_lookup",
    "uncommon_languages",
    "medication_event_profile",
    "readmission_summary",
]
MEASUREMENT_JOBS = [
    "vitals_by_date",
    "vitals_by_date_numeric",
    "blood_pressure_by_date",
    "blood_pressure_readings",
    "vitals_stay_matches",
    "primary_procedure_categories",
    "procedure_categories_by_prefix",
    "measurement_quality",
    "vitals_dataset",
    "blood_pressure_dataset",
    "procedures_dataset",
]
PREPARATION_JOBS = [
    "race_groups",
    "language_groups",
    "category_regrouping",
    "dedupe_keep_first",
    "duplicate_rows",
    "complete_rows",
    "grouped_base",
    "distinct_levels",
    "level_frequencies",
    "duplicate_key_counts",
    "null_counts",
    "one_hot_vocabulary",
    "one_hot_indicators",
    "drop_rare_indicators",
    "table_shapes",
    "feature_columns",
    "zscores",
    "z_outlier_flags",
    "range_outlier_flags",
    "outlier_rows",
    "remove_outliers",
    "outlier_summary",
    "zscore_histogram",
    "outlier_row_counts",
    "train_test_split",
    "assign_folds",
]
STAY_JOBS = [("medications", "medication_combinations"), ("medications", "medication_regimens"), ("occupancy", "admission_congestion"), ("occupancy", "overlapping_stays")]
OTHER_JOBS = [
    ("storage", "constraint_violations"),
    ("storage", "load_source_tables"),
    ("streams", "stream_medication_counts"),
    ("streams", "stream_medication_timing"),
]

CASES = (
    [("features", n) for n in FEATURE_JOBS]
    + [("measurements", n) for n in MEASUREMENT_JOBS]
    + [("preparation", n) for n in PREPARATION_JOBS]
    + STAY_JOBS
    + OTHER_JOBS
)


@pytest.fixture(scope="module")
def small():
    d = data_dir("sf0.001")
    return d, duck(d)


@pytest.fixture(scope="module")
def odd():
    d = data_dir("odd")
    return d, duck(d)


@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_reference_sql(spark, small, module, name):
    d, con = small
    mod = importlib.import_module(f"staylens.jobs.{module}")
    assert_same(getattr(mod, name)(spark, d), con, getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [("features", n) for n in FEATURE_JOBS] + [("measurements", n) for n in MEASUREMENT_JOBS] + STAY_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, module, name):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    d, con = odd
    mod = importlib.import_module(f"staylens.jobs.{module}")
    assert_same(getattr(mod, name)(spark, d), con, getattr(mod, name.upper() + "_SQL"))
