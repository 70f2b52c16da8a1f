"""Items that occur together in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_pairs(items: DataFrame, basket: str, item: str, measure: str, block: int = 256) -> DataFrame:
    """Counts the baskets that hold both items of each pair: item_a, item_b, baskets, mean_measure.

    ``items`` has one row for each item of a basket, with the basket's ``measure``. Each pair
    appears once, the lesser text first. A basket with more than ``block`` items is cut into blocks
    by a hash, and every two blocks meet under a key of their own. So the pairs of a very large
    basket are dealt over many tasks, each of which joins two blocks at most.
    """
    sizes = items.groupBy(basket).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
    dealt = items.join(sizes, basket).withColumn("_own", F.pmod(F.hash(item), F.col("_blocks")))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    meeting = [F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")]
    a = dealt.select(F.col(basket), *meeting, F.col("_own").alias("_own_a"), F.col(item).alias("item_a"), F.col(measure).alias("_measure"))
    b = dealt.select(F.col(basket), *meeting, F.col("_own").alias("_own_b"), F.col(item).alias("item_b"))
    here = (F.least("_own_a", "_own_b") == F.col("_low")) & (F.greatest("_own_a", "_own_b") == F.col("_high"))
    pairs = a.join(b, [basket, "_low", "_high"]).where(here & (F.col("item_a") < F.col("item_b")))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"), (F.sum("_measure").cast("double") / F.count("*")).alias("mean_measure"))
