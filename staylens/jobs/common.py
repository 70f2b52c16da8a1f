"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens import presets
from staylens.sources.store import TableStore
from staylens.sources.tables import read_sources


def sources(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    """Typed raw tables, projected to the columns the jobs use."""
    return read_sources(spark, source_dir, names)


def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store for tables derived from ``source_dir``."""
    return TableStore.for_sources(spark, source_dir)


def sql_text_list(values) -> str:
    """Values as a SQL list of text literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


GIVEN_EVENTS_SQL = sql_text_list(presets.GIVEN_EVENTS)
