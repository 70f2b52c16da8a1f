"""Running totals and previous rows of a table in order, however large one group is.

A window over a group puts the whole group into one task. Here the rows are sorted into range
partitions instead, which cut through large groups. Each partition is worked out by itself, and
what goes over an edge (the running total or the last row of the group that continues there) is
carried over from the partitions before. Only those carries, one for each partition, pass through
the driver.

The columns that order the rows should tell them apart: equal rows can't be cut apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import as_column
from staylens.sources.checkpoints import durable

_PART, _PLACE, _GROUP = "_range_part", "_range_place", "_range_group"
_HELPERS = (_PART, _PLACE, _GROUP)


def _placed(rows: DataFrame, group: Sequence[str], order: Sequence) -> DataFrame:
    """The rows in order, kept, with the number of their range partition and a place that grows along the order."""
    keys = [as_column(c) for c in (*group, *order)]
    marked = rows.withColumn(_GROUP, F.struct(F.lit(0).alias("all"), *group))
    kept = durable(marked.repartitionByRange(*keys).sortWithinPartitions(*keys))
    place = F.monotonically_increasing_id()
    return kept.withColumn(_PLACE, place).withColumn(_PART, F.shiftright(_PLACE, 33).cast("int"))


def _with_carries(placed: DataFrame, carries: list[tuple], carried: str) -> DataFrame:
    """Adds to the rows of the group that continues in a partition what was carried into it.

    `carries` has (partition, group, value); it is as long as there are partitions at most.
    """
    schema = placed.select(F.col(_PART), F.col(_GROUP), F.col(carried)).schema
    names = {_PART: "_to_part", _GROUP: "_to_group", carried: "_carried"}
    table = placed.sparkSession.createDataFrame(carries, schema).withColumnsRenamed(names)
    same = (F.col(_PART) == F.col("_to_part")) & F.col(_GROUP).eqNullSafe(F.col("_to_group"))
    return placed.join(F.broadcast(table), same, "left").drop("_to_part", "_to_group")


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence, value: Column, name: str) -> DataFrame:
    """Adds `name`: the sum of `value` over the row and all rows of its group before it in `order`."""
    placed = _placed(rows.withColumn(name, value), group, order)
    sums = placed.groupBy(_PART, _GROUP).agg(F.sum(name).alias("total"), F.min(_PLACE).alias("start"))
    edges = sums.groupBy(_PART).agg(F.min_by(_GROUP, "start").alias("first"), F.max_by(F.struct(_GROUP, "total"), "start").alias("last"))
    carries, group_now, total = [], None, 0
    for edge in edges.orderBy(_PART).collect():
        if edge["first"] == group_now:
            carries.append((edge[_PART], group_now, total))
        total = edge["last"]["total"] + (total if edge["last"][_GROUP] == group_now else 0)
        group_now = edge["last"][_GROUP]
    so_far = Window.partitionBy(_PART, _GROUP).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn(name, F.sum(name).over(so_far))
    out = _with_carries(summed, carries, name)
    return out.withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0))).drop("_carried", *_HELPERS)


def with_previous(rows: DataFrame, group: Sequence[str], order: Sequence, column: Column, name: str) -> DataFrame:
    """Adds `name`: the value of `column` in the row before this one in its group, null in the first row."""
    placed = _placed(rows.withColumn(name, column), group, order)
    last = placed.groupBy(_PART).agg(F.min_by(_GROUP, _PLACE).alias("first"), F.max_by(F.struct(_GROUP, name), _PLACE).alias("last"))
    carries, before = [], None
    for edge in last.orderBy(_PART).collect():
        if before is not None and edge["first"] == before[_GROUP]:
            carries.append((edge[_PART], before[_GROUP], before[name]))
        before = edge["last"]
    along = Window.partitionBy(_PART, _GROUP).orderBy(_PLACE)
    shifted = placed.withColumns({name: F.lag(name).over(along), "_leads": F.row_number().over(along) == 1})
    out = _with_carries(shifted, carries, name)
    return out.withColumn(name, F.when(F.col("_leads"), F.col("_carried")).otherwise(F.col(name))).drop("_carried", "_leads", *_HELPERS)


def positions(rows: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Adds `name`: the place of the row among all rows in `order`, from 1 on."""
    placed = _placed(rows, (), order)
    counts = placed.groupBy(_PART).count().orderBy(_PART).collect()
    carries, before = [], 0
    for part, count in counts:
        carries.append((part, before))
        before += count
    table = placed.sparkSession.createDataFrame(carries, f"{_PART} int, _before long")
    inside = F.col(_PLACE).bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(table), _PART).withColumn(name, F.col("_before") + inside + 1).drop("_before", *_HELPERS)
