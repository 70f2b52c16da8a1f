"""The three branch datasets built on the base dataset.

Each branch joins base rows to per-admission or per-(patient, date) rows:
the vitals and blood-pressure branches by an interval join on the patient
(equality key plus a date range, planned as a sort-merge join), the
procedures branch by an equi-join on the admission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.codes import bucket_code_ranges
from staylens.functions.numeric import to_numeric
from staylens.functions.pressure import mean_arterial_pressure
from staylens.functions.time import days
from staylens.operators import joins, measurements
from staylens.plans.features import BASE_COLUMNS

VITALS_COLUMNS = BASE_COLUMNS + ("chartdate", "max_bmi", "min_bmi", "weight", "height")
BP_COLUMNS = BASE_COLUMNS + ("chartdate", "sbp", "dbp", "map")
PROCEDURES_COLUMNS = BASE_COLUMNS + ("icd_code", "procedure_category")


def vitals_by_date(vital: DataFrame, compare: str = "text") -> DataFrame:
    """Body measurements pivoted per (patient, date), for dates that have BMI, weight and height."""
    valid = measurements.valid_measurements(vital, presets.BODY_MEASURES)
    return measurements.pivot_measurements(
        valid, ["patient_id", "chartdate"], presets.BMI, presets.WEIGHT, presets.HEIGHT, compare=compare
    )


def blood_pressure_by_date(vital: DataFrame) -> DataFrame:
    """Highest systolic and diastolic pressure per (patient, date)."""
    valid = measurements.valid_measurements(vital, [presets.BLOOD_PRESSURE])
    return measurements.pivot_blood_pressure(valid, ["patient_id", "chartdate"])


def blood_pressure_readings(vital: DataFrame) -> DataFrame:
    """Every valid blood-pressure reading split into systolic and diastolic numbers."""
    valid = measurements.valid_measurements(vital, [presets.BLOOD_PRESSURE])
    return measurements.blood_pressure_readings(valid).select("patient_id", "chartdate", "seq_num", "result_value", "sbp", "dbp")


def near_stay(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Spans joined to the patient's dates from two days before admission to discharge, inclusive."""
    return joins.interval_join(
        spans, points, "patient_id", "chartdate", "admission_time", "discharge_time", days(presets.MEASUREMENT_LOOKBACK_DAYS)
    )


def vitals_dataset(base: DataFrame, vital: DataFrame) -> DataFrame:
    """Base rows joined to complete body-measurement dates near the stay, values read as decimals."""
    matched = near_stay(base, vitals_by_date(vital, compare="text"))
    return matched.select(
        *BASE_COLUMNS,
        "chartdate",
        *[to_numeric(c).alias(c) for c in ("max_bmi", "min_bmi", "weight", "height")],
    )


def blood_pressure_dataset(base: DataFrame, vital: DataFrame) -> DataFrame:
    """Base rows joined to blood-pressure dates near the stay, with mean arterial pressure."""
    matched = near_stay(base, blood_pressure_by_date(vital))
    return matched.select(*BASE_COLUMNS, "chartdate", "sbp", "dbp", mean_arterial_pressure("sbp", "dbp").alias("map"))


def procedure_categories(procedures: DataFrame, match: str = "text") -> DataFrame:
    """Primary ICD-9 procedures (version '9', sequence '1') with their category."""
    primary = measurements.primary_procedures(procedures)
    return primary.select(
        "admission_id",
        "icd_code",
        bucket_code_ranges("icd_code", presets.PROCEDURE_RANGES, presets.OTHER_PROCEDURE_CATEGORY, match).alias(
            "procedure_category"
        ),
    )


def procedures_dataset(base: DataFrame, procedures: DataFrame, match: str = "text") -> DataFrame:
    """Base rows joined to their primary ICD-9 procedures, with the procedure category."""
    return joins.join_details(base, procedure_categories(procedures, match), "admission_id").select(*PROCEDURES_COLUMNS)
