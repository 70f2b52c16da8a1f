"""Long-form measurements: validity filters, per-date pivots and quality profiles.

The pivots are conditional aggregates grouped by (patient, date), so they
combine partially on the map side; no Spark ``pivot`` (which would first
collect the distinct names) is needed because the names are fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.numeric import is_plain_decimal, to_numeric
from staylens.functions.pressure import is_pressure_reading, split_blood_pressure

PLACEHOLDER = "."


def valid_measurements(df: DataFrame, names: Sequence[str], name_col: str = "result_name", value_col: str = "result_value") -> DataFrame:
    """Rows of the named measurements whose value is neither null nor the '.' placeholder."""
    return df.filter(F.col(name_col).isin(list(names)) & F.col(value_col).isNotNull() & (F.col(value_col) != PLACEHOLDER))


def primary_procedures(df: DataFrame, version: str = "9", seq: str = "1") -> DataFrame:
    """Procedure rows of the given ICD version and sequence number, compared as text."""
    return df.filter((F.col("icd_version") == version) & (F.col("seq_num") == seq))


def pivot_measurements(
    valid: DataFrame,
    keys: Sequence[str],
    bmi: str,
    weight: str,
    height: str,
    compare: str = "text",
) -> DataFrame:
    """One row per key group that has all three measurements: max and min BMI, max weight and height.

    ``compare='text'`` takes extremes of the text in binary order and keeps
    it unchanged; ``'numeric'`` reads each value as a decimal first and
    ignores text that is not a number.
    """
    name = F.col("result_name")
    value = F.col("result_value") if compare == "text" else to_numeric("result_value")

    def of(n):
        return F.when(name == n, value)

    def seen(n):
        return F.max(F.when(name == n, F.lit(1)))

    out = valid.groupBy(*keys).agg(
        F.max(of(bmi)).alias("max_bmi"),
        F.min(of(bmi)).alias("min_bmi"),
        F.max(of(weight)).alias("weight"),
        F.max(of(height)).alias("height"),
        seen(bmi).alias("_has_bmi"),
        seen(weight).alias("_has_weight"),
        seen(height).alias("_has_height"),
    )
    return complete_groups(out, ["_has_bmi", "_has_weight", "_has_height"])


def complete_groups(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Keep groups where every presence flag is set, then drop the flags."""
    cond = None
    for f in flags:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond).drop(*flags)


def blood_pressure_readings(valid: DataFrame, on_error: str = "null") -> DataFrame:
    """Each reading with its systolic and diastolic numbers."""
    sbp, dbp = split_blood_pressure("result_value", on_error=on_error)
    return valid.withColumns({"sbp": sbp, "dbp": dbp})


def pivot_blood_pressure(valid: DataFrame, keys: Sequence[str], on_error: str = "null") -> DataFrame:
    """Highest systolic and highest diastolic number per key group (possibly from different readings)."""
    readings = blood_pressure_readings(valid, on_error)
    return readings.groupBy(*keys).agg(F.max("sbp").alias("sbp"), F.max("dbp").alias("dbp"))


def measurement_quality(vital: DataFrame, pressure_marker: str = "Blood Pressure") -> DataFrame:
    """Per result name: rows, null values, '.' placeholders, unreadable values and exact repeats.

    Values of names containing ``pressure_marker`` are readable when they
    are two decimal numbers joined by one '/'; others when they are one
    decimal number. Repeats are counted from whole-row groups, which are
    aggregated before the per-name totals.
    """
    v = F.col("result_value")
    readable = F.when(F.col("result_name").contains(pressure_marker), is_pressure_reading(v)).otherwise(is_plain_decimal(v))
    per_row = vital.groupBy(*vital.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_row = per_row.withColumn(
        "_kind",
        F.when(v.isNull(), F.lit("null")).when(v == PLACEHOLDER, F.lit("dot")).when(~readable, F.lit("unreadable")),
    )
    copies = F.col("_copies")
    return per_row.groupBy("result_name").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("_kind") == "null", copies).otherwise(0)).cast("bigint").alias("null_values"),
        F.sum(F.when(F.col("_kind") == "dot", copies).otherwise(0)).cast("bigint").alias("dot_values"),
        F.sum(F.when(F.col("_kind") == "unreadable", copies).otherwise(0)).cast("bigint").alias("unreadable_values"),
        F.sum(copies - 1).cast("bigint").alias("repeated_rows"),
    )
