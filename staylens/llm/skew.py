"""Joining rows with totals of their keys where single keys hold a large share of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys whose totals are broadcast. Any other key has less than a thousandth of all rows.
FREQUENT_KEYS = 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str, spread: Column | str) -> DataFrame:
    """Adds to each row what `totals` holds for its key; rows whose key isn't there are left out.

    `totals` has one row for each key, with the key's number of rows as `n`. The totals of the most
    frequent keys are broadcast, and the rows of these keys are dealt over all tasks by a hash of
    `spread`. A plain join would put all rows of a key into one task, and Spark doesn't
    split such a task where one side is an aggregate.
    """
    value = F.struct(*(c for c in totals.columns if c != key))
    frequent = totals.orderBy(F.desc("n")).limit(FREQUENT_KEYS).select(F.col(key).alias("_key"), value.alias("_frequent"))
    marked = rows.join(F.broadcast(frequent), F.col(key) == F.col("_key"), "left").drop("_key")
    share = F.when(F.col("_frequent").isNull(), 0).otherwise(1 + F.pmod(F.hash(spread), F.lit(FREQUENT_KEYS)))
    marked = marked.withColumn("_place", F.xxhash64(key, share))
    others = totals.select(F.col(key).alias("_key"), F.xxhash64(key, F.lit(0)).alias("_key_place"), value.alias("_other"))
    found = marked.join(others, (F.col(key) == F.col("_key")) & (F.col("_place") == F.col("_key_place")), "left")
    found = found.withColumn("_found", F.coalesce("_frequent", "_other")).where("_found is not null")
    return found.select(*rows.columns, "_found.*")
