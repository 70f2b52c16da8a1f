"""Model preparation: from the four datasets to cleaned numeric tables.

Per dataset: keep the first row per admission, drop rows with any null,
group category levels, then flag outliers (z-scores for counts, age, hours
and mean pressure; fixed bounds for body measures and pressures) with
statistics taken once over all prepared rows. One-hot encoding uses a
vocabulary fitted on the prepared procedures rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.categories import group_by_keyword, keep_levels, remap_levels
from staylens.operators import dedupe, encoding, outliers, splitting
from staylens.operators.profiling import union_all

KEY = "admission_id"

GROUPING = {
    "race": lambda c: group_by_keyword(c, presets.RACE_KEYWORDS, presets.RACE_DEFAULT),
    "primary_language": lambda c: keep_levels(c, presets.COMMON_LANGUAGES, presets.LANGUAGE_DEFAULT),
    **{col: (lambda groups: (lambda c: remap_levels(c, groups)))(groups) for col, groups in presets.CATEGORY_GROUPS.items()},
}


def order_columns(dataset: str) -> list[str]:
    """Columns that decide which repeated admission row comes first."""
    helper = presets.DATASET_ORDER_COLUMN[dataset]
    return ([helper] if helper else []) + ["first_service"]


def first_rows(df: DataFrame, dataset: str) -> DataFrame:
    """The first row per admission, by the dataset's helper column then first service."""
    return dedupe.dedupe_keep_first(df, KEY, order_columns(dataset))


def complete_rows(df: DataFrame, dataset: str) -> DataFrame:
    """First rows per admission with no null in any column."""
    return dedupe.drop_incomplete(first_rows(df, dataset))


def group_categories(df: DataFrame) -> DataFrame:
    """Race, language, service, admission type and location replaced by their groups."""
    return encoding.group_levels(df, GROUPING)


def prepare(df: DataFrame, dataset: str) -> DataFrame:
    """De-duplicated, complete and grouped rows of one dataset."""
    return group_categories(complete_rows(df, dataset))


def prepare_all(datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: prepare(df, name) for name, df in datasets.items()}


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c in presets.NUMERIC_COLUMNS if c in df.columns]


def vocabulary(prepared: Mapping[str, DataFrame]) -> DataFrame:
    """One-hot vocabulary fitted on the prepared procedures rows."""
    return encoding.fit_one_hot(prepared["procedures"], presets.ENCODED_COLUMNS, presets.INTEGER_LEVEL_COLUMNS)


def zscores(prepared: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, admission_id, column_name, value, z) for every prepared row and numeric column."""
    parts = []
    for name, df in prepared.items():
        z = outliers.zscores(df, KEY, numeric_columns(df))
        parts.append(z.select(F.lit(name).alias("dataset"), KEY, "column_name", "value", "z"))
    return union_all(parts)


def z_outlier_flags(z: DataFrame) -> DataFrame:
    return outliers.flag_z_outliers(z, presets.Z_RULE_COLUMNS, presets.Z_THRESHOLD)


def range_outlier_flags(prepared: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, admission_id, column_name, value) outside the plausible bounds."""
    parts = []
    for name, df in prepared.items():
        r = outliers.flag_range_outliers(df, KEY, presets.RANGE_BOUNDS)
        parts.append(r.select(F.lit(name).alias("dataset"), KEY, "column_name", "value"))
    return union_all(parts)


def outlier_flags(z: DataFrame, prepared: Mapping[str, DataFrame]) -> DataFrame:
    """All flagged (dataset, admission_id, column_name) under both rules."""
    cols = ["dataset", KEY, "column_name"]
    return z_outlier_flags(z).select(*cols).unionByName(range_outlier_flags(prepared).select(*cols))


def outlier_rows(flags: DataFrame) -> DataFrame:
    """(dataset, admission_id, flags): rows flagged in any column, with the number of flagged columns."""
    return flags.groupBy("dataset", KEY).agg(F.count_distinct("column_name").cast("int").alias("flags"))


def labelled_rows(prepared: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, admission_id, duration_hours as double) for every prepared row."""
    return union_all(
        [df.select(F.lit(n).alias("dataset"), KEY, F.col(presets.LABEL).cast("double").alias(presets.LABEL)) for n, df in prepared.items()]
    )


def remove_outliers(prepared: Mapping[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Prepared rows not flagged in any column, with their label."""
    return labelled_rows(prepared).join(rows.select("dataset", KEY), ["dataset", KEY], "left_anti")


def values_long(prepared: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, admission_id, column_name, value) for every numeric column present."""
    parts = []
    for name, df in prepared.items():
        cols = numeric_columns(df)
        long = df.select(KEY, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot([KEY], cols, "column_name", "value")
        parts.append(long.select(F.lit(name).alias("dataset"), KEY, "column_name", "value"))
    return union_all(parts)


def mark_outliers(values: DataFrame, flags: DataFrame) -> DataFrame:
    marks = flags.distinct().withColumn("is_outlier", F.lit(True))
    return values.join(marks, ["dataset", KEY, "column_name"], "left").withColumn(
        "is_outlier", F.coalesce(F.col("is_outlier"), F.lit(False))
    )


def outlier_summary(prepared: Mapping[str, DataFrame], flags: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample deviation of each column's inliers and outliers."""
    marked = mark_outliers(values_long(prepared), flags).filter(F.col("value").isNotNull())
    return outliers.summarise(marked, ["dataset", "column_name", "is_outlier"])


def zscore_histogram(z: DataFrame, flags: DataFrame, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of inlier z-scores per dataset and column."""
    inliers = z.join(flags.distinct(), ["dataset", KEY, "column_name"], "left_anti").filter(F.col("z").isNotNull())
    return outliers.histogram(inliers, ["dataset", "column_name"], bins)


def outlier_row_counts(prepared: Mapping[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Rows, removed and kept per dataset."""
    removed = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("removed"))
    totals = labelled_rows(prepared).groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    out = totals.join(removed, "dataset", "left").withColumn("removed", F.coalesce(F.col("removed"), F.lit(0)))
    return out.select("dataset", "rows", "removed", (F.col("rows") - F.col("removed")).alias("kept"))


def plain_features(df: DataFrame) -> list[str]:
    """Features that are columns of the dataset as they are."""
    return [c for c in df.columns if c not in presets.NON_FEATURE_COLUMNS and c not in presets.ENCODED_COLUMNS]


def feature_names(df: DataFrame, vocab: list[tuple[str, str, str]]) -> list[str]:
    """Model features of a prepared dataset, sorted in binary order of name.

    An encoded column is replaced by its indicators even if it has a single level and so none.
    """
    inds = [i for c, _, i in vocab if c in df.columns and i not in presets.RARE_INDICATORS]
    return sorted(plain_features(df) + inds, key=lambda s: s.encode("utf-8"))


def feature_columns(prepared: Mapping[str, DataFrame], vocab: DataFrame) -> DataFrame:
    """(dataset, feature, position) for each dataset's model features."""
    spark = vocab.sparkSession
    plain = spark.createDataFrame([(n, c) for n, df in prepared.items() for c in plain_features(df)], "dataset string, feature string")
    encoded = spark.createDataFrame([(n, c) for n, df in prepared.items() for c in df.columns if c in presets.ENCODED_COLUMNS], "dataset string, column_name string")
    indicators = vocab.filter(~F.col("indicator").isin(list(presets.RARE_INDICATORS))).join(encoded, "column_name").select("dataset", F.col("indicator").alias("feature"))
    position = F.row_number().over(Window.partitionBy("dataset").orderBy("feature")).cast("int")
    return plain.unionByName(indicators).select("dataset", "feature", position.alias("position"))


def feature_rows(df: DataFrame, vocab: list[tuple[str, str, str]]) -> DataFrame:
    """admission_id, label and ``features``, an array of doubles in the order of ``feature_names``."""
    values = encoding.feature_array(df, feature_names(df, vocab), vocab)
    return df.select(KEY, F.col(presets.LABEL).cast("double").alias("label"), values.alias("features"))


def model_table(df: DataFrame, vocab: list[tuple[str, str, str]], rows: DataFrame, dataset: str) -> DataFrame:
    """Numeric model table of one dataset without its outlier ``rows``."""
    return feature_rows(df.join(rows.filter(F.col("dataset") == dataset).select(KEY), KEY, "left_anti"), vocab)


def split(removed: DataFrame, seed: int = presets.SEED) -> DataFrame:
    """(dataset, admission_id, split) over outlier-free rows, with each dataset's shares."""
    parts = []
    for name, (train, test) in presets.SPLIT_SHARES.items():
        part = removed.filter(F.col("dataset") == name)
        parts.append(splitting.train_test_split(part, KEY, name, train, test, seed).select("dataset", KEY, "split"))
    return union_all(parts)


def folds(split_rows: DataFrame, dataset: str = "base", k: int = presets.FOLDS, seed: int = presets.SEED) -> DataFrame:
    """(admission_id, fold) for the training rows of one dataset."""
    train = split_rows.filter((F.col("dataset") == dataset) & (F.col("split") == "train"))
    return splitting.assign_folds(train, KEY, k, seed).select(KEY, "fold")
