"""Admission cleaning rules.

The three rules (negative stay, no service row, lone service row that
already names a previous service) are decided in one pass: service rows are
counted per admission with a map-side partial aggregate, then joined once
to the admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEGATIVE_STAY = "negative_stay"
NO_SERVICE = "no_service"
SERVICE_ERROR = "service_error"


def drop_missing_scores(df: DataFrame, cols) -> DataFrame:
    """Remove rows where any of the score columns is null."""
    return df.na.drop(subset=list(cols))


def fill_missing_scores(df: DataFrame, cols, value: int = 0) -> DataFrame:
    """Replace null scores by ``value``."""
    return df.na.fill(value, list(cols))


def drop_negative_durations(df: DataFrame, start: str, end: str) -> DataFrame:
    """Remove rows whose end is earlier than their start; zero-length and null spans stay."""
    return df.filter(~F.coalesce(F.col(end) < F.col(start), F.lit(False)))


def singleton_groups(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur in exactly one row, with that row's other columns."""
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in others])
        .filter(F.col("_rows") == 1)
        .drop("_rows")
    )


def service_errors(service: DataFrame) -> DataFrame:
    """Admissions whose only service row already names a previous service."""
    lone = singleton_groups(service.select("admission_id", "previous_service", "current_service"), "admission_id")
    return lone.filter(F.col("previous_service").isNotNull())


def first_service(service: DataFrame) -> DataFrame:
    """Service rows with no previous service: (admission_id, first_service), repeats kept."""
    return service.filter(F.col("previous_service").isNull()).select(
        "admission_id", F.col("current_service").alias("first_service")
    )


def service_summary(service: DataFrame) -> DataFrame:
    """Per admission: number of service rows and of rows naming a previous service."""
    return service.groupBy("admission_id").agg(
        F.count(F.lit(1)).alias("service_rows"),
        F.count("previous_service").alias("rows_with_previous"),
    )


def classify_admissions(admission: DataFrame, service: DataFrame) -> DataFrame:
    """Admissions with the first cleaning rule that removes them, or null ``reason`` if kept.

    Adds ``reason`` and ``service_rows``. The rules commute, so checking
    them in a fixed order only decides which reason is reported.
    """
    joined = admission.join(service_summary(service), "admission_id", "left")
    rows = F.coalesce(F.col("service_rows"), F.lit(0)).cast("bigint")
    reason = (
        F.when(F.coalesce(F.col("discharge_time") < F.col("admission_time"), F.lit(False)), F.lit(NEGATIVE_STAY))
        .when(rows == 0, F.lit(NO_SERVICE))
        .when((rows == 1) & (F.col("rows_with_previous") == 1), F.lit(SERVICE_ERROR))
    )
    return joined.withColumn("service_rows", rows).withColumn("reason", reason).drop("rows_with_previous")


def clean_admissions(admission: DataFrame, service: DataFrame) -> DataFrame:
    """Admissions that survive all three cleaning rules, with their own columns unchanged."""
    return classify_admissions(admission, service).filter(F.col("reason").isNull()).select(*admission.columns)
