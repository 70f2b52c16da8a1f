"""Declared schemas of the eight raw hospital tables.

Each column is (name, Spark type, declared maximum length or None). The
length is the source system's declared limit; the data does not always
respect it, so it is checked by ``check_constraints`` rather than enforced.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
INT = T.IntegerType()

TABLE_COLUMNS: dict[str, tuple[tuple[str, T.DataType, int | None], ...]] = {
    "admission": (
        ("patient_id", S, 8),
        ("admission_id", S, 8),
        ("admission_time", TS, None),
        ("discharge_time", TS, None),
        ("death_time", S, None),
        ("admission_type", S, 40),
        ("admission_provider_id", S, None),
        ("admission_location", S, 40),
        ("discharge_location", S, 40),
        ("insurance", S, 10),
        ("primary_language", S, 30),
        ("marital_status", S, 15),
        ("race", S, 50),
        ("edregtime", S, None),
        ("edouttime", S, None),
        ("hospital_expire_flag", S, None),
    ),
    "patient": (
        ("patient_id", S, 8),
        ("gender", S, 1),
        ("age", INT, None),
        ("anchor_year", S, None),
        ("anchor_year_group", S, None),
        ("dod", S, None),
    ),
    "service": (
        ("patient_id", S, 8),
        ("admission_id", S, 8),
        ("transfertime", S, None),
        ("previous_service", S, 8),
        ("current_service", S, 8),
    ),
    "diagnoses_icd": (
        ("patient_id", S, 8),
        ("admission_id", S, 8),
        ("seq_num", S, None),
        ("icd_code", S, None),
        ("icd_version", S, None),
    ),
    "procedures_icd": (
        ("patient_id", S, 8),
        ("admission_id", S, 8),
        ("seq_num", S, None),
        ("chartdate", S, None),
        ("icd_code", S, None),
        ("icd_version", S, None),
    ),
    "emar": (
        ("patient_id", S, 8),
        ("admission_id", S, 8),
        ("emar_id", S, None),
        ("emar_seq", S, None),
        ("poe_id", S, None),
        ("pharmacy_id", S, None),
        ("enter_provider_id", S, None),
        ("chart_time", TS, None),
        ("medication", S, None),
        ("event_txt", S, 50),
        ("scheduletime", TS, None),
        ("storetime", TS, None),
    ),
    "drg_code": (
        ("patient_id", S, 8),
        ("admission_id", S, 8),
        ("drg_type", S, 8),
        ("drg_code", S, None),
        ("description", S, None),
        ("drg_severity", INT, None),
        ("drg_mortality", INT, None),
    ),
    "vital": (
        ("patient_id", S, 8),
        ("chartdate", TS, None),
        ("seq_num", INT, None),
        ("result_name", S, 50),
        ("result_value", S, 20),
    ),
}

TABLES = tuple(TABLE_COLUMNS)

# Primary keys declared by the source system.
PRIMARY_KEYS = {"admission": "admission_id", "patient": "patient_id"}

# Columns the feature jobs read; the rest are dropped on load.
USED_COLUMNS = {
    "admission": (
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
    ),
    "patient": ("patient_id", "gender", "age"),
    "service": ("patient_id", "admission_id", "previous_service", "current_service"),
    "diagnoses_icd": ("patient_id", "admission_id"),
    "procedures_icd": ("patient_id", "admission_id", "seq_num", "icd_code", "icd_version"),
    "emar": ("patient_id", "admission_id", "chart_time", "event_txt", "scheduletime", "storetime"),
    "drg_code": ("patient_id", "admission_id", "drg_severity", "drg_mortality"),
    "vital": ("patient_id", "chartdate", "result_name", "result_value"),
}


def schema_of(table: str) -> T.StructType:
    """The declared Spark schema of a raw table."""
    return T.StructType([T.StructField(n, t, True) for n, t, _ in TABLE_COLUMNS[table]])


def length_limits(table: str) -> dict[str, int]:
    """Declared maximum lengths of a table's string columns."""
    return {n: limit for n, _, limit in TABLE_COLUMNS[table] if limit is not None}
