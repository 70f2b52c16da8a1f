"""Join operators: one-row lookups, interval joins and column refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def choose_one_row(df: DataFrame, key: str, preference: Sequence[Column], values: Sequence[str], count_name: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``preference`` tuple (nulls lowest).

    Done as a ``max`` over a struct, which aggregates partially on the map
    side, so a hot key is reduced before the shuffle. Rows tied on the whole
    tuple must agree on ``values``.
    """
    pref = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)], *[F.col(v) for v in values])
    aggs = [F.max(pref).alias("_best")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_best.{v}").alias(v) for v in values], *([count_name] if count_name else []))


def attach_lookup(df: DataFrame, lookup: DataFrame, key: str, cols: Sequence[str], preference: Sequence[Column]) -> DataFrame:
    """Left-join the preferred lookup row per key; the row count of ``df`` is unchanged, no match gives null."""
    chosen = choose_one_row(lookup.filter(F.col(key).isNotNull()), key, preference, cols)
    return df.join(chosen, key, "left")


def join_details(df: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Inner equi-join to detail rows, one output row per matching detail row."""
    return df.join(details, key, "inner")


def interval_join(spans: DataFrame, points: DataFrame, key: str, ts: str, start: str, end: str, lookback: Column, bucket_days: int = 30) -> DataFrame:
    """Inner join of spans to points with equal key and ``start - lookback <= ts <= end``.

    Both bounds are inclusive and every match is kept. A span stands under each
    bucket of ``bucket_days`` days that it touches and a point under one, so
    they meet at most once, and only with spans and points of the same time. One
    key with very many of both is so dealt over many tasks.
    """

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_date(time.cast("date")) / bucket_days)

    first, last = F.col(start) - lookback, F.col(end)
    s = spans.where(first <= last).withColumn("_bucket", F.explode(F.sequence(bucket(first), bucket(last)))).alias("s")
    p = points.withColumn("_bucket", bucket(F.col(ts))).alias("p")
    cond = (
        (F.col(f"s.{key}") == F.col(f"p.{key}"))
        & (F.col("s._bucket") == F.col("p._bucket"))
        & (F.col(f"p.{ts}") >= F.col(f"s.{start}") - lookback)
        & (F.col(f"p.{ts}") <= F.col(f"s.{end}"))
    )
    return s.join(p, cond, "inner").select(
        *[F.col(f"s.{c}") for c in spans.columns], *[F.col(f"p.{c}") for c in points.columns if c != key]
    )


def refresh_columns(df: DataFrame, updates: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Overwrite ``cols`` from ``updates`` (one row per key); unmatched rows keep their values."""
    u = updates.select(F.col(key), F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = df.join(u, key, "left")
    return joined.select(
        *[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
