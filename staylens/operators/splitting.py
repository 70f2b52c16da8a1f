"""Repeatable train/test/unused splits and cross-validation folds.

Assignments are hashes of (seed, purpose, dataset, key), so they do not
depend on partitioning or on other rows, and the split and fold draws are
independent because they use different salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.hashing import uniform


def split_label(u: Column, train: float, test: float) -> Column:
    """'train' below ``train``, 'test' below ``train + test``, else 'unused'."""
    return F.when(u < F.lit(train), F.lit("train")).when(u < F.lit(train + test), F.lit("test")).otherwise(F.lit("unused"))


def train_test_split(df: DataFrame, key: str, dataset: str, train: float, test: float, seed: int) -> DataFrame:
    """Add ``split`` from a hash of the seed, dataset and key."""
    return df.withColumn("split", split_label(uniform(seed, "split", F.lit(dataset), key), train, test))


def assign_folds(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` in 0..k-1 from a hash of the seed and key, independent of the split."""
    return df.withColumn("fold", F.floor(uniform(seed, "fold", key) * F.lit(k)).cast("int"))
