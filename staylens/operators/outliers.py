"""Outlier rules: z-scores against population statistics and fixed plausible bounds.

Statistics are one aggregate per dataset, taken once over all prepared rows
before anything is removed; only that single row of means and deviations
reaches the driver, and it is inlined into the plan as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column (one aggregate)."""
    if not cols:
        return {}
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def zscore_exprs(stats: Mapping[str, tuple[float | None, float | None]]) -> dict:
    """z = (value - mean) / std per column; null when std is 0 or undefined."""
    out = {}
    for c, (mean, std) in stats.items():
        if mean is None or std is None or std == 0:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)
    return out


def zscores(df: DataFrame, key: str, cols: Sequence[str], stats: Mapping | None = None) -> DataFrame:
    """Long-form z-scores: (key, column_name, value, z), one row per row and present column."""
    present = [c for c in cols if c in df.columns]
    stats = stats if stats is not None else column_stats(df, present)
    exprs = zscore_exprs({c: stats[c] for c in present})
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"), e.alias("z")) for c, e in exprs.items()]
    return df.select(key, F.explode(F.array(*cells)).alias("_c")).select(key, "_c.column_name", "_c.value", "_c.z")


def flag_z_outliers(z: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """z-score rows of the given columns whose |z| rounded to 9 places exceeds the threshold."""
    return z.filter(F.col("column_name").isin(list(cols)) & (F.abs(F.round(F.col("z"), 9)) > F.lit(threshold)))


def flag_range_outliers(df: DataFrame, key: str, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Values outside inclusive (low, high) bounds: (key, column_name, value)."""
    present = [c for c in bounds if c in df.columns]
    if not present:
        return df.select(key, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("double").alias("value")).limit(0)
    long = df.select(key, *[F.col(c).cast("double").alias(c) for c in present]).unpivot([key], present, "column_name", "value")
    cond = None
    for c in present:
        lo, hi = bounds[c]
        this = (F.col("column_name") == c) & ~F.col("value").between(F.lit(lo), F.lit(hi))
        cond = this if cond is None else cond | this
    return long.filter(cond)


def summarise(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of ``value`` per group (2-place half-even)."""
    v = F.col("value")
    return values.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.bround(F.avg(v), 2).alias("mean"),
        F.bround(F.stddev_samp(v), 2).alias("std"),
    )


def histogram(z: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins of z from its least to its greatest value per group, all bins listed.

    ``z`` holds ``value`` and its z-score ``z`` per row.

    Bin k covers lower <= z < upper and the last bin includes the maximum;
    when min equals max every value falls in bin 1 and all bounds equal it.
    """
    zc, v = F.col("z"), F.col("value")
    stats = z.groupBy(*by).agg(
        F.min(zc).alias("_lo"), F.max(zc).alias("_hi"), F.min(v).alias("_vlo"), F.max(v).alias("_vhi")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # z is an increasing affine map of the value, so a row's bin is found from
    # the value itself, which is exact for whole-number columns whose z-scores
    # fall on bin edges.
    position = F.lit(float(bins)) * (v - F.col("_vlo")) / (F.col("_vhi") - F.col("_vlo"))
    # One stats row per group (dataset x numeric column), a bounded table.
    binned = z.join(F.broadcast(stats), list(by), "inner").select(
        *by,
        F.when(F.col("_vhi") == F.col("_vlo"), F.lit(1))
        .otherwise(F.least(F.floor(position) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    k = F.col("bin")
    grid = stats.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        *by,
        "bin",
        (F.col("_lo") + (k - 1) * width).alias("lower"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + k * width).alias("upper"),
    )
    return grid.join(counts, [*by, "bin"], "left").select(*by, "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
