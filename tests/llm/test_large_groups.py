"""Near-duplicates and joins whose keys hold very many rows, against plain Python versions.

All texts are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from staylens.llm import near_dedup, skew
from staylens.llm.components import components
from staylens.llm.near_dedup import near_duplicates
from staylens.llm.skew import join_totals


def roots(n, links):
    """The least node that each of n nodes is connected with."""
    root = list(range(n))
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if x == old else x for x in root]
    return root


def test_components_of_large_clusters_equal_comparing_all_pairs(spark, monkeypatch):
    rnd = random.Random(11)
    texts = []
    for family in range(6):
        base = [f"w{family}x{i}" for i in range(150)]
        for _ in range(50):
            own = base.copy()
            for place in rnd.sample(range(150), rnd.choice([0, 1, 2, 4, 5, 6])):
                own[place] = f"n{rnd.random()}"
            texts.append(own)
    rnd.shuffle(texts)
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = roots(len(sets), pairs)
    assert 6 < len(set(expected)) < 250

    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    for block in (8, 256):
        monkeypatch.setattr(near_dedup, "SET_BLOCK", block)
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame, percent=85).collect()}
        assert [got[i] for i in range(len(texts))] == expected


def test_rows_of_frequent_keys_find_their_totals_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "FREQUENT_KEYS", 2)
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"), "id")
    totals = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("most")).where("k != 7")
    got = join_totals(rows, totals, "k", "id")
    assert got.columns == ["k", "id", "n", "most"]
    assert sorted(got.collect()) == sorted(rows.join(totals, "k").collect())
    assert join_totals(rows, totals.limit(0), "k", "id").count() == 0


def test_components_around_a_hub(spark):
    edges = [(500, i) for i in range(10, 300)] + [(i, i + 1) for i in range(300, 340)] + [(5, 700), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = roots(701, edges)
    assert got == {i: expected[i] for i in {x for e in edges if e[0] != e[1] for x in e}}
