"""The trie against a plain one built in memory. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from staylens.llm import prefix_trie as module
from staylens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, size int"


def plain(rows, members=()):
    talks = {c: [] for c in members} | {r[0]: [] for r in rows if r[0] is not None}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            talks[c].append((role or "", text or ""))
    nodes = defaultdict(list)
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            nodes[tuple(talk[:depth])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        children[node[:-1] if node else None] += 1
    for node, held in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    found = set()
    for node, held in nodes.items():
        ends = ",".join(str(c) for c in sorted(held) if len(talks[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        found.add((min(held), len(node), parent, len(held), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    assert len(found) == len(nodes)
    return found


def invented(seed, talks, longest, kinds=3):
    """Conversations that share beginnings, with nulls, repeated turns, and one that holds most rows."""
    rnd = random.Random(seed)
    rows = []
    for c in range(talks):
        for turn in range(rnd.choice([1, 2, 5, longest])):
            rows.append((c * 7 % 1009, rnd.choice([turn, turn, turn, None]), rnd.choice(["user", None]), rnd.choice(["é", "yes", "no", None, ""][:kinds]), "x", 1))
    return rows


@pytest.mark.parametrize("bits", [10, 2])
def test_trie_equals_plain_one(spark, monkeypatch, bits):
    """With stretches of four turns, their totals are cut again and again."""
    monkeypatch.setattr(module, "STRETCH_BITS", bits)
    rows = [*invented(1, 60, 9, 2), *((5000 + c, t, "user", "copy", None, 0) for c in range(40) for t in range(12)), (None, 1, "user", "no id", None, 0)]
    rows += [(9000, t, "user", f"turn {t % 3}", None, 0) for t in range(300)] + [(9001, t, "user", f"turn {t % 3}", None, 0) for t in range(250)]
    members = [1, 5000, 777_777]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = prefix_trie(frame, frame.select("conv_id").union(spark.createDataFrame([(m,) for m in members], "conv_id long")))
    assert [len(found.columns), found.schema["conv_id"].dataType.simpleString()] == [8, "bigint"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, members)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
