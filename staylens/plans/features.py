"""Admission features and the base dataset.

Plan shape: every child table (procedures, diagnoses, medication events,
DRG rows, service rows) is reduced to one row per admission by a partial
aggregate, then joined on ``admission_id``. The readmission window and the
patient join share the ``patient_id`` partitioning. Medication events, the
largest table, are scanned once for both the counts and the timing sums.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.time import duration_hours, elapsed, epoch_hours, zero_interval
from staylens.operators import aggregates, cleaning, joins, temporal

FEATURE_COLUMNS = (
    "patient_id",
    "admission_id",
    "admission_time",
    "discharge_time",
    "admission_type",
    "admission_location",
    "insurance",
    "primary_language",
    "marital_status",
    "race",
    "procedure_count",
    "diagnoses_count",
    "first_service",
    "medications_ordered",
    "medications_given",
    "readmission_status",
    "duration",
    "age",
    "gender",
    "duration_hours",
)
BASE_COLUMNS = FEATURE_COLUMNS + (
    "drg_severity",
    "drg_mortality",
    "medication_delays",
    "medication_duration",
    "medication_delays_hours",
    "medication_duration_hours",
)


def clean_admissions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Admissions that survive the negative-stay, no-service and service-error rules."""
    return cleaning.clean_admissions(tables["admission"], tables["service"])


def readmissions(clean: DataFrame) -> DataFrame:
    """Cleaned admissions with the gap since the patient's previous discharge and the 30-day flag."""
    with_gap = temporal.gap_since_previous(clean, "patient_id", "admission_time", "discharge_time", "admission_id")
    return with_gap.withColumn("readmission_status", temporal.flag_readmission("gap", presets.READMISSION_DAYS))


def stay_durations(admission: DataFrame) -> DataFrame:
    """Stay as an interval and as hours with seconds discarded (the model's label)."""
    duration = elapsed("admission_time", "discharge_time")
    return admission.select("admission_id", duration.alias("duration"), duration_hours(duration).alias("duration_hours"))


def medication_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The single medication-event aggregate shared by the counts and the timing columns."""
    return aggregates.medication_activity(tables["emar"], presets.GIVEN_EVENTS)


def _feature_rows(tables: Mapping[str, DataFrame], activity: DataFrame) -> DataFrame:
    """Feature rows with the whole medication aggregate attached.

    The aggregate is joined once with all its columns, so the base dataset
    reads the timing sums from the same join instead of a second scan and
    shuffle of the medication events.
    """
    clean = readmissions(clean_admissions(tables)).drop("gap")
    patient = tables["patient"].select("patient_id", "age", "gender")
    procedures = aggregates.count_children(tables["procedures_icd"], "admission_id", "procedure_count")
    diagnoses = aggregates.count_children(tables["diagnoses_icd"], "admission_id", "diagnoses_count")
    counts = ("procedure_count", "diagnoses_count", "medications_ordered", "medications_given")

    df = clean.join(patient, "patient_id", "inner")
    df = df.join(procedures, "admission_id", "left").join(diagnoses, "admission_id", "left").join(activity, "admission_id", "left")
    df = df.join(cleaning.first_service(tables["service"]), "admission_id", "inner")
    duration = elapsed("admission_time", "discharge_time")
    return df.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in counts else F.col(c) for c in df.columns],
        duration.alias("duration"),
        duration_hours(duration).alias("duration_hours"),
    )


def admission_features(tables: Mapping[str, DataFrame], activity: DataFrame | None = None) -> DataFrame:
    """The 20-column per-admission feature table.

    One row per (clean admission, first-service row, patient row): an
    admission with two first-service rows gives two rows.
    """
    activity = activity if activity is not None else medication_activity(tables)
    return _feature_rows(tables, activity).select(*FEATURE_COLUMNS)


def drg_scores(drg_code: DataFrame) -> DataFrame:
    """One (severity, mortality) pair per admission in the DRG rows.

    Preference: rows with both scores, then highest severity, then highest
    mortality (nulls lowest); both scores come from the chosen row.
    """
    complete = F.col("drg_severity").isNotNull() & F.col("drg_mortality").isNotNull()
    return joins.choose_one_row(
        drg_code.filter(F.col("admission_id").isNotNull()),
        "admission_id",
        [complete, F.col("drg_severity"), F.col("drg_mortality")],
        ["drg_severity", "drg_mortality"],
        count_name="drg_rows",
    )


def medication_timing(activity: DataFrame) -> DataFrame:
    """Per admission: signed delay sum and positive store-lag sum, as intervals and hours."""
    return activity.select(
        "admission_id",
        F.col("delays").alias("medication_delays"),
        F.col("positive_store_lag").alias("medication_duration"),
    )


def with_timing_hours(df: DataFrame) -> DataFrame:
    """Zero-fill the timing intervals and add their hours."""
    df = aggregates.fill_intervals(df, ["medication_delays", "medication_duration"])
    return df.withColumns(
        {
            "medication_delays_hours": epoch_hours("medication_delays"),
            "medication_duration_hours": epoch_hours("medication_duration"),
        }
    )


def base_dataset(tables: Mapping[str, DataFrame], missing_drg: str = "zero", features: DataFrame | None = None) -> DataFrame:
    """Admission features plus DRG scores and medication timing: the 26-column base dataset.

    ``missing_drg='zero'`` sets missing scores to 0; ``'drop'`` removes
    admissions whose chosen DRG row lacks a score or that have no DRG row.
    Scores and timing are per admission, so repeated feature rows do not
    multiply the sums. When stored ``features`` are given, timing is joined
    to them; otherwise it comes from the same medication join as the counts.
    """
    activity = medication_activity(tables)
    if features is None:
        rows = _feature_rows(tables, activity).withColumnsRenamed(
            {"delays": "medication_delays", "positive_store_lag": "medication_duration"}
        )
    else:
        rows = features.join(medication_timing(activity), "admission_id", "left")
    scores = drg_scores(tables["drg_code"]).drop("drg_rows")
    score_cols = ["drg_severity", "drg_mortality"]
    if missing_drg == "drop":
        df = rows.join(cleaning.drop_missing_scores(scores, score_cols), "admission_id", "inner")
    else:
        df = cleaning.fill_missing_scores(rows.join(scores, "admission_id", "left"), score_cols, 0)
    return with_timing_hours(df).select(*BASE_COLUMNS)


def timing_per_admission(admission: DataFrame, activity: DataFrame) -> DataFrame:
    """Medication timing for every admission row, zero when no event qualifies."""
    df = admission.select("admission_id").join(medication_timing(activity), "admission_id", "left")
    return with_timing_hours(df)


__all__ = [
    "BASE_COLUMNS",
    "FEATURE_COLUMNS",
    "admission_features",
    "base_dataset",
    "clean_admissions",
    "drg_scores",
    "medication_activity",
    "medication_timing",
    "readmissions",
    "stay_durations",
    "timing_per_admission",
    "zero_interval",
]
