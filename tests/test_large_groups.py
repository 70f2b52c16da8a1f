"""One patient, stay or instant that holds most rows gives the same results as others, over many tasks."""

import datetime as dt
import math

from pyspark.sql import functions as F

from staylens.functions.time import days
from staylens.operators.baskets import count_pairs
from staylens.operators.joins import interval_join
from staylens.plans import occupancy


def test_large_basket_gives_every_pair_once(spark):
    rows = [("large", f"m{i:03}", 2) for i in range(200)] + [("small", m, 5) for m in ("m000", "m001", "x")] + [("lone", "m000", 1)]
    found = {(r[0], r[1]): (r[2], r[3]) for r in count_pairs(spark.createDataFrame(rows, "b string, i string, h int"), "b", "i", "h", block=16).collect()}
    assert len(found) == math.comb(200, 2) + 2
    assert found["m000", "m001"] == (2, 3.5) and found["m000", "x"] == (1, 5.0) and found["m100", "m101"] == (1, 2.0)
    assert all(a < b for a, b in found)


def test_interval_join_finds_each_match_once(spark):
    start = dt.datetime(2131, 1, 1)
    at = lambda d: start + dt.timedelta(days=d)
    spans = [(k, i, at(i * 3), at(i * 3 + length)) for k in ("p", "q") for i, length in enumerate([0, 1, 29, 30, 31, 300, -1, -5] * 6)]
    points = [(k, at(d / 2)) for k in ("p", "r") for d in range(-10, 800)]
    s = spark.createDataFrame(spans, "k string, i int, a timestamp_ntz, z timestamp_ntz")
    p = spark.createDataFrame(points, "k string, t timestamp_ntz")
    expected = sorted((k, i, t) for k, i, a, z in spans for q, t in points if k == q and a - dt.timedelta(days=2) <= t <= z)
    assert sorted((r["k"], r["i"], r["t"]) for r in interval_join(s, p, "k", "t", "a", "z", days(2)).collect()) == expected


def test_congestion_counts_other_stays_under_way(spark):
    hour = lambda h: dt.datetime(2131, 5, 1) + dt.timedelta(hours=h)
    stays = [("a", 8, 12), ("b", 10, 11), ("c", 11, 13), ("d", 30, 30), ("e", 30, 31), ("f", 30, 40)]
    found = occupancy.admission_congestion(spark.createDataFrame([(i, hour(a), hour(z)) for i, a, z in stays], "admission_id string, admission_time timestamp_ntz, discharge_time timestamp_ntz"))
    assert dict(found.collect()) == {"a": 0, "b": 1, "c": 1, "d": 2, "e": 1, "f": 1}


def test_stays_of_one_patient_are_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    time = F.timestamp_micros(F.col("id") * 1_000_000).cast("timestamp_ntz")
    stays = spark.range(2000).select(F.lit("p").alias("patient_id"), F.col("id").cast("string").alias("admission_id"), time.alias("admission_time"), (time + days(1)).alias("discharge_time"))
    found = occupancy.overlapping_stays(stays)
    assert found.groupBy(F.spark_partition_id()).count().count() > 3
    assert found.count() == 1999
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
