"""Profiling operators: shapes, duplicates, nulls, levels and constraint checks.

Each profile is one aggregate over the table (one pass, partial aggregation
on the map side), reshaped with ``unpivot`` into long form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lookup_rows(df: DataFrame, key: str, value) -> DataFrame:
    """All rows whose key equals ``value`` exactly; none when ``value`` is None."""
    if value is None:
        return df.limit(0)
    return df.filter(F.col(key) == F.lit(value))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def table_shapes(frames: Mapping[str, DataFrame], encoded_widths: Mapping[str, int] | None = None) -> DataFrame:
    """Row and column counts per named table, one small aggregate per table."""
    parts = []
    for name, df in frames.items():
        cols = [F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns")]
        if encoded_widths is not None:
            cols.append(F.lit(encoded_widths[name]).alias("encoded_columns"))
        parts.append(df.agg(*cols))
    return union_all(parts)


def duplicate_count(frames: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Rows, distinct keys and repeated keys per named table."""
    parts = []
    for name, df in frames.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("distinct_admissions")).select(
                F.lit(name).alias("dataset"),
                "rows",
                "distinct_admissions",
                (F.col("rows") - F.col("distinct_admissions")).alias("duplicate_rows"),
                (F.col("rows") > F.col("distinct_admissions")).alias("has_duplicates"),
            )
        )
    return union_all(parts)


def null_counts(df: DataFrame, dataset: str | None = None) -> DataFrame:
    """Null values per column, in long form (column_name, null_count)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "column_name", "null_count")
    if dataset is not None:
        long = long.select(F.lit(dataset).alias("dataset"), "column_name", "null_count")
    return long


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column_name", value: str = "level") -> DataFrame:
    """Unpivot columns into (ids..., column_name, value) rows."""
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(list(ids), list(cols), name, value)


def distinct_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each column, as (column_name, level)."""
    return to_long(df, [], cols).filter(F.col("level").isNotNull()).distinct()


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How often each level of each column occurs, as (column_name, level, n)."""
    return to_long(df, [], cols).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


def check_constraints(
    df: DataFrame,
    table: str,
    key: str | None,
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Violation counts per rule: key not-null and uniqueness, and string length limits.

    One aggregate over the table. Lengths count characters (code points) of
    the text as stored; nulls never violate a length rule.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if key is not None:
        aggs += [F.count_if(F.col(key).isNull()).alias("_key_nulls"), F.count_distinct(F.col(key)).alias("_key_distinct")]
    aggs += [F.count_if(F.length(F.col(c)) > n).alias(f"_len_{c}") for c, n in max_lengths.items()]
    stats = df.agg(*aggs)
    rows = []
    if key is not None:
        rows.append(F.struct(F.lit(key).alias("column_name"), F.lit("not_null").alias("rule"), F.lit(None).cast("int").alias("limit"), F.col("_key_nulls").alias("violations")))
        rows.append(F.struct(F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), F.lit(None).cast("int").alias("limit"), (F.col("_rows") - F.col("_key_distinct")).alias("violations")))
    for c, n in max_lengths.items():
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"), F.lit(n).cast("int").alias("limit"), F.col(f"_len_{c}").alias("violations")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.limit", F.col("r.violations").cast("bigint").alias("violations")
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of a table: rows, nulls, distinct values, and characters of text (null for other types).

    Values are counted once each before they are summed up, so frequent ones cost no more than others.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = value_counts(df, df.columns)
    characters = F.when(F.col("column_name").isin(texts), F.coalesce(F.sum(F.length("level") * F.col("n")), F.lit(0)))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("level").isNull(), F.col("n"))), F.lit(0)).alias("null_count"), F.count("level").alias("distinct_count"), characters.alias("characters")
    )
    none = df.sparkSession.createDataFrame([(c, 0 if c in texts else None) for c in df.columns], "column_name string, none long")
    return none.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")], F.coalesce("characters", "none").alias("characters")
    )


def quantiles(df: DataFrame, group: str, column: str, shares: Mapping[str, float], k: int = 2000) -> DataFrame:
    """Approximate quantiles per group: the group, its number of rows ``n`` and one column for each share.

    Each task sends one KLL sketch of each group (Karnin et al., 2016), and sketches merge, so no
    values are sorted or gathered. With ``k`` = 2000 ranks are off by about 0.3% of the rows.
    """
    sketches = df.groupBy(group).agg(F.kll_sketch_agg_double(column, k).alias("_sketch"))
    found = F.kll_sketch_get_quantile_double("_sketch", F.array(*[F.lit(float(q)) for q in shares.values()]))
    return sketches.select(group, F.kll_sketch_get_n_double("_sketch").alias("n"), *[found[i].alias(name) for i, name in enumerate(shares)])


def rank_within(df: DataFrame, key: str, order: str, name: str = "rank") -> DataFrame:
    """Number rows per key by ``order``, tied rows being identical.

    Rows are first counted per (key, order value), and only those distinct
    groups are ranked, so a key with very many identical rows is never
    sorted in one task; the counts are then expanded back to rows.
    """
    groups = df.groupBy(key, order).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranked = groups.select(key, order, F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n"))).alias(name))
    return ranked.withColumn(name, F.col(name).cast("int"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
