"""Running totals, previous rows and positions over range partitions equal plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators.ordered import positions, running_total, with_previous


@pytest.fixture(scope="module")
def rows(spark):
    """One group holds most of the rows, some rows have no group and some no value."""
    rnd = random.Random(1)
    data = [(rnd.choice(["a", "b", "large", "large", "large", None]), i, rnd.choice([None, -3, 1, 4])) for i in range(600)]
    return spark.createDataFrame(data, "k string, i int, v int")


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keeps small tables in several partitions, so that groups go over their edges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def same(a, b):
    assert a.columns == b.columns
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_running_total_and_previous_row(rows):
    along = Window.partitionBy("k").orderBy("i")
    value = F.coalesce("v", F.lit(0))
    same(running_total(rows, ["k"], ["i"], value, "total"), rows.withColumn("total", F.sum(value).over(along)))
    same(with_previous(rows, ["k"], ["i"], F.col("v"), "before"), rows.withColumn("before", F.lag("v").over(along)))
    same(running_total(rows, [], ["i"], value, "total"), rows.withColumn("total", F.sum(value).over(Window.orderBy("i"))))


def test_positions(rows):
    same(positions(rows, [F.desc("i")], "place"), rows.withColumn("place", F.lit(600) - F.col("i")))


def test_large_group_is_spread_over_partitions(rows):
    tasks = running_total(rows.where("k = 'large'"), ["k"], ["i"], F.lit(1), "n").groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 3


def test_empty_table(rows):
    none = rows.limit(0)
    assert running_total(none, ["k"], ["i"], F.lit(1), "n").count() == 0
    assert with_previous(none, ["k"], ["i"], F.col("v"), "n").count() == 0
    assert positions(none, ["i"], "n").count() == 0
