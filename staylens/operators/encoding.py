"""Category grouping and one-hot encoding.

Reports use the vocabulary (distinct levels per column) as a table. Only the
model's feature array needs its names on the driver, where they fix the
order of the features; encoding is then one projection of
``column == level`` comparisons.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.profiling import to_long


def select_categoricals(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """The string columns of a frame, less ``exclude``."""
    from pyspark.sql import types as T

    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude])


def levels_except(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Distinct non-null values of a column other than ``keep`` (exact text)."""
    values = df.select(col).filter(F.col(col).isNotNull())
    kept = df.sparkSession.createDataFrame([(k,) for k in keep], f"{col} string")
    return values.subtract(kept)


def fit_one_hot(df: DataFrame, cols: Sequence[str], integer_cols: Sequence[str] = ()) -> DataFrame:
    """Sorted levels per column with the first dropped: (column_name, level, position, indicator).

    Levels sort as text in binary order, except ``integer_cols`` which sort
    as integers. ``position`` is the 1-based rank, so kept levels start at 2.
    """
    present = [c for c in cols if c in df.columns]
    levels = to_long(df, [], present).filter(F.col("level").isNotNull()).distinct()
    as_int = F.when(F.col("column_name").isin(list(integer_cols)), F.col("level").try_cast("long"))
    w = Window.partitionBy("column_name").orderBy(as_int.asc_nulls_last(), F.col("level"))
    ranked = levels.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("position") >= 2).select(
        "column_name", "level", "position", F.concat_ws("_", "column_name", "level").alias("indicator")
    )


def collect_vocabulary(vocabulary: DataFrame) -> list[tuple[str, str, str]]:
    """The vocabulary on the driver as (column_name, level, indicator), ordered."""
    rows = vocabulary.orderBy("column_name", "position").collect()
    return [(r["column_name"], r["level"], r["indicator"]) for r in rows]


def indicator_columns(df: DataFrame, vocabulary: Sequence[tuple[str, str, str]], skip: Sequence[str] = ()) -> dict:
    """0/1 double expressions, one per indicator whose column the frame has."""
    out = {}
    for column, level, indicator in vocabulary:
        if column in df.columns and indicator not in skip:
            out[indicator] = F.coalesce((F.col(column) == F.lit(level)).cast("double"), F.lit(0.0))
    return out


def indicators_long(df: DataFrame, key: str, vocabulary: DataFrame, cols: Sequence[str], skip: Sequence[str] = ()) -> DataFrame:
    """Indicator values in long form: (key, indicator, value); unseen levels give all zeros.

    Indicator names are carried as data, not column names, because levels
    may differ only in case ('Urgent', 'urgent') and Spark resolves column
    names case-insensitively.
    """
    wanted = vocabulary.filter(~F.col("indicator").isin(list(skip))).select("column_name", F.col("level").alias("_level"), "indicator")
    values = to_long(df, [key], [c for c in cols if c in df.columns]).join(wanted, "column_name")
    return values.select(key, "indicator", F.coalesce((F.col("level") == F.col("_level")).cast("double"), F.lit(0.0)).alias("value"))


def feature_array(df: DataFrame, names: Sequence[str], vocabulary: Sequence[tuple[str, str, str]]):
    """One array<double> column holding the named features in order.

    A name is either a column of the frame or an indicator of the
    vocabulary; indicators are computed in place, never materialised as
    columns, so levels differing only in case cannot collide.
    """
    ind = indicator_columns(df, vocabulary)
    return F.array(*[ind[n] if n in ind else F.col(n).cast("double") for n in names])


def group_levels(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """Replace columns by grouping expressions built from their own values."""
    return df.withColumns({c: fn(F.col(c)) for c, fn in rules.items() if c in df.columns})
