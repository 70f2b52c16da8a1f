"""Importance resampling against a plain version of its definition. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from staylens.llm.crc_grams import word_run_checksums
from staylens.llm.resampling import WORDS, resample


def word_list(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def runs(words, n):
    return [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


def invented(seed, n=80):
    """Odd texts: letters of several bytes, capitals, separators in a row, and very long words."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeXYZé日 .,-0") for _ in range(rnd.choice([3, 9, 40, 300])))
    return ["", " ,. ", "one", "two words", "x" * 70_000 + " y z", *(" ".join(word() for _ in range(rnd.randint(1, 60))) for _ in range(n))]


def test_checksums_of_all_runs_equal_those_of_their_texts():
    texts = invented(1)
    counts, found = word_run_checksums([t.encode() for t in texts], WORDS, 3)
    for i, text in enumerate(texts):
        words = word_list(text)
        assert counts[i] == len(words)
        for n, (checksums, owner) in enumerate(found, 1):
            assert checksums[owner == i].tolist() == [zlib.crc32(run.encode()) for run in runs(words, n)]


def plain(docs, target, percent, buckets=10_000):
    def features(text):
        words = word_list(text)
        return [zlib.crc32(run.encode()) % buckets for n in (1, 2, 3) for run in runs(words, n)]

    held = [features(text) for _, text in docs]
    s, t = Counter(b for f in held for b in f), Counter(b for text in target for b in features(text))
    all_s, all_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in s}
    rows = []
    for (key, text), feats in zip(docs, held):
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in feats)
        rows.append([key, len(feats), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    fit = sorted((r for r, (_, text) in zip(rows, docs) if len(word_list(text)) >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for place, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = place
    return sorted(map(str, map(tuple, rows)))


def test_draw_equals_plain_version(spark):
    docs = [*enumerate(invented(2, 150)), (None, " ".join(map(str, range(40)))), (900, None), (7, "repeated id")]
    target = [*invented(3, 5), None]
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, place string, fit int")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40, 100):
        assert sorted(str(tuple(r)) for r in resample(frame, items, percent).collect()) == plain(docs, target, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    assert resample(none, one).count() == 0
    assert [tuple(r)[:2] for r in resample(one, none).collect()] == [(1, 6)]
