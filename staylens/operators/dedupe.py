"""Keeping one row per key, and listing the repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.profiling import rank_within


def dedupe_keep_first(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The first row per key in ``order_by`` order (ascending, nulls first).

    Computed as a ``min`` over a struct led by the order columns, which
    aggregates partially on the map side, so a key with very many rows is
    reduced before the shuffle instead of being sorted in one task. Rows
    tied on the order columns must be identical.
    """
    order = list(order_by)
    rest = [c for c in df.columns if c != key and c not in order]
    best = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return best.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in df.columns])


def duplicate_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Second and later rows per key, ranked by ``order``: (key, order, rank)."""
    return rank_within(df, key, order).filter(F.col("rank") >= 2)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with a null in any column."""
    return df.na.drop(how="any")
