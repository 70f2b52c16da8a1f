"""Jobs that use the fitted forests, on the smallest tables and on rows made for the tests."""

import datetime as dt
import math
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F
from staylens.operators.profiling import quantiles
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def as_view(con, name, frame):
    path = tempfile.mkdtemp(prefix="view-") + "/rows"
    frame.write.parquet(path)
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")


def test_quantiles_are_within_their_rank_error(spark):
    values = {"many": [(i * 7919) % 50_000 / 7 for i in range(50_000)], "same": [3.0] * 500, "one": [5.0]}
    frame = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double").repartition(8)
    for row in quantiles(frame, "g", "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}).collect():
        held, n = values[row["g"]], row["n"]
        assert n == len(held)
        for share, found in zip((0.25, 0.5, 0.75, 0.9), row[2:]):
            assert sum(v < found for v in held) <= (share + 0.01) * n + 1 and sum(v <= found for v in held) >= (share - 0.01) * n - 1
    assert frame.limit(0).groupBy("g").agg(F.count("*")).count() == quantiles(frame.limit(0), "g", "v", {"p50": 0.5}).count()
