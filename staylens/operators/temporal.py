"""Per-entity ordering: gaps between consecutive stays and readmission flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.time import days
from staylens.operators.ordered import with_previous


def gap_since_previous(df: DataFrame, entity: str, start: str, end: str, tie: str, name: str = "gap") -> DataFrame:
    """Add ``start`` minus the previous row's ``end`` per entity, ordered by (start, tie).

    The first row of an entity gets null. Rows are dealt by ranges of the
    order, so an entity that owns a large share of them is spread over tasks.
    """
    before = with_previous(df, [entity], [start, tie], F.col(end), "_previous_end")
    return before.withColumn(name, F.col(start) - F.col("_previous_end")).drop("_previous_end")


def flag_readmission(gap, within_days: int) -> Column:
    """1 when the gap is strictly under ``within_days`` (negative gaps included), else 0."""
    g = gap if isinstance(gap, Column) else F.col(gap)
    return F.when(g < days(within_days), F.lit(1)).otherwise(F.lit(0)).cast("int")
