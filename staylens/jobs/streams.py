"""Streaming jobs over medication events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.common import GIVEN_EVENTS_SQL
from staylens.sources.store import TableStore
from staylens.streaming import medication

STREAM_MEDICATION_COUNTS_SQL = f"""
SELECT admission_id, count(*) AS events, count(*) FILTER (WHERE event_txt IN ({GIVEN_EVENTS_SQL})) AS given
FROM emar WHERE admission_id IS NOT NULL GROUP BY admission_id"""

STREAM_MEDICATION_TIMING_SQL = """
SELECT admission_id,
       CAST(coalesce(sum(epoch_us(chart_time) - epoch_us(scheduletime)), 0) AS DOUBLE) / 1000000.0 AS delay_seconds,
       CAST(coalesce(sum(CASE WHEN storetime > chart_time THEN epoch_us(storetime) - epoch_us(chart_time) END), 0) AS DOUBLE)
         / 1000000.0 AS lag_seconds
FROM emar WHERE admission_id IS NOT NULL GROUP BY admission_id"""


def _folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a stream keeps its results; changed source files start a new one."""
    return f"{TableStore.for_sources(spark, source_dir, 'streams').root}/{name}"


def stream_medication_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running ordered and given event counts per admission over emar read as a stream."""
    totals = medication.running_totals(medication.emar_stream(spark, source_dir), medication.count_aggregates())
    return medication.run_running_totals(totals, _folder(spark, source_dir, "medication_counts"))


def stream_medication_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running delay and storage-lag seconds per admission over emar read as a stream."""
    totals = medication.running_totals(medication.emar_stream(spark, source_dir), medication.timing_aggregates())
    newest = medication.run_running_totals(totals, _folder(spark, source_dir, "medication_timing"))
    seconds = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("delay_seconds", "lag_seconds")]
    return newest.select("admission_id", *seconds)
