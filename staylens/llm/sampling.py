"""Bounded samples of labelled rows for fitting models on the driver."""

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, label: str, order: str, size: int) -> list[Row]:
    """For each value of `label` the `size` rows with the least `order`, a hash; equal hashes may add a few.

    The first passes read only the two columns and find where each label's sample ends, so that no
    other column is sorted.
    """
    labels = [row[0] for row in rows.select(label).where(F.col(label).isNotNull()).distinct().collect()]
    if not labels:
        return []
    ends = sample_ends(rows, label, order, size, labels).collect()
    wanted = F.lit(False)
    for end in ends:
        wanted |= (F.col(label) == end[0]) & (F.col(order) <= end[1])
    return sorted(rows.where(wanted).limit(2 * size * len(ends)).collect(), key=lambda row: (str(row[label]), row[order]))


def sample_ends(rows: DataFrame, label: str, order: str, size: int, labels: list) -> DataFrame:
    """The greatest `order` in each label's sample; every partition passes on `size` rows of a label at most."""
    keys = rows.select(label, order)
    least = [keys.where(F.col(label) == value).orderBy(order).limit(size) for value in labels]
    return reduce(DataFrame.unionAll, least).groupBy(label).agg(F.max(order).alias("_end"))
