"""Per-key aggregates of child tables.

Every child table is aggregated to one row per key before it is joined,
so joins never multiply child rows, and the partial aggregate runs on the
map side: a key that owns a large share of rows still sends only one
partial row per map task across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.time import elapsed, zero_interval


def count_children(child: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key of a child table, as ``name`` (repeats included)."""
    return child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_children_where(child: DataFrame, key: str, pred: Column, name: str, total: str | None = None) -> DataFrame:
    """Rows per key where ``pred`` holds (nulls count as false), optionally with all rows as ``total``."""
    aggs = [count_where(pred).alias(name)]
    if total:
        aggs.insert(0, F.count(F.lit(1)).alias(total))
    return child.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def attach_counts(parent: DataFrame, counts: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Left-join per-key counts; keys without children get 0."""
    joined = parent.join(counts, key, "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in names else F.col(c) for c in joined.columns]
    )


def medication_activity(emar: DataFrame, given_events: Sequence[str]) -> DataFrame:
    """One pass over medication events, per admission.

    Gives ``medications_ordered`` (all rows), ``medications_given`` (rows
    whose event text is exactly one of ``given_events``), ``delays`` (signed
    sum of chart minus schedule time where both exist, null if none),
    ``positive_store_lag`` (sum of store minus chart time where store is
    later, null if none) and ``store_lag`` (signed sum of store minus chart
    time where both exist, null if none).
    """
    delay = elapsed("scheduletime", "chart_time")
    lag = elapsed("chart_time", "storetime")
    return (
        emar.filter(F.col("admission_id").isNotNull())
        .groupBy("admission_id")
        .agg(
            F.count(F.lit(1)).alias("medications_ordered"),
            F.count_if(F.coalesce(F.col("event_txt").isin(list(given_events)), F.lit(False))).alias("medications_given"),
            F.sum(delay).alias("delays"),
            F.sum(F.when(F.col("storetime") > F.col("chart_time"), lag)).alias("positive_store_lag"),
            F.sum(lag).alias("store_lag"),
        )
    )


def fill_intervals(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace null intervals by zero."""
    return df.select(*[F.coalesce(F.col(c), zero_interval()).alias(c) if c in names else F.col(c) for c in df.columns])


def count_where(cond: Column) -> Column:
    """Rows where a condition holds, nulls counting as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
