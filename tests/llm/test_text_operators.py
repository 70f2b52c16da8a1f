"""Text operators against plain Python versions, on small rows with odd ones among them.

All texts are made up for the tests, personal data included.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from staylens.llm import queries
from staylens.llm.decontamination import find_contamination
from staylens.llm.language_id import fit_language_model, identify_language
from staylens.llm.line_dedup import drop_repeated_passages
from staylens.llm.lm_scoring import BACKOFF, score_fluency
from staylens.llm.near_dedup import near_duplicates
from staylens.llm.packing import pack_documents, piece_lengths
from staylens.llm.pii import base_spans, find_personal_data, fit_field
from staylens.llm.quality_classifier import fit_line_model, score_quality
from staylens.llm.quality_rules import judge_quality
from staylens.llm.sampling import hashed_sample, sample_ends
from staylens.llm.token_counts import Viterbi, count_tokens

SCHEMA = "doc_id long, text string, node string, label string, start string"


def words(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, repeated rows, a long text, and columns with names the operators use."""
    base = words(120, 1)
    near, far = base.copy(), base.copy()
    near[60] = "changed"
    far[::12] = ["changed"] * 10
    passage = "\n".join(" ".join(words(30, s)) for s in (91, 92, 93))
    texts = [
        (1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(near)), (4, " ".join(far)), (5, None), (6, ""), (7, " \n\t "), (8, "one two"), (9, "One  two"),
        (10, " ".join(words(60, 2)) + "\n" + passage + "\nits end"), (11, "A start.\n" + passage), (12, "é ü 日本語 don't 12.5%"), (13, " ".join(words(30_000, 3))), (None, "no id"), (8, "one two"),
    ]
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def found(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_near_duplicates_are_grouped_by_their_sets(docs):
    got = found(near_duplicates(docs))
    assert [got[i]["component_id"] for i in range(1, 14)] == [1, 1, 1, 4, 5, 6, 7, 8, 8, 10, 11, 12, 13]
    assert got[1]["kept"] and not got[2]["kept"] and not got[3]["kept"] and got[None]["kept"]
    assert got[1]["n_shingles"] == 116 and got[8]["n_shingles"] == 1 and got[6]["n_shingles"] == 0
    assert near_duplicates(docs).count() == docs.count()


def test_chains_of_near_duplicates_are_followed(spark):
    text, rows = words(200, 5), []
    for i in range(40):
        rows.append((100 - i, " ".join(text)))
        text[i * 5] = f"new{i}"
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(frame).collect()} == {61}


def test_repeated_passages_go_but_the_first_stays(docs):
    got = found(drop_repeated_passages(docs))
    assert got[11]["text"].strip() == "A start." and got[11]["removed_words"] == 90
    assert got[10]["removed_words"] == 0 and got[5]["text"] is None and got[6]["text"] == ""
    assert got[3]["removed_words"] == 0


def test_exact_copies_go_beside_one_with_other_capitals_or_blank_lines(spark):
    lines = [" ".join(words(30, seed)) for seed in (71, 72, 73)] + ["a short line", "and another", "and a third"]
    passage = "\n".join(lines)
    rows = [(1, passage.upper()), (2, passage), (3, passage), (4, "\n\n".join(lines)), (5, passage)]
    got = found(drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["removed_words"] for i in (1, 2)] == [0, 0]
    assert got[3]["text"] == got[5]["text"] == ""


def test_repeated_passages_of_any_line_length_are_found(spark):
    rows, planted = [], {}
    for width in (3, 5, 7, 9, 12, 15, 30):
        for i in range(20):
            seed = 1000 * width + 10 * i
            passage = [" ".join(words(width, seed * 50 + j)) for j in range(-(-60 // width))]
            for copy in (1, 2):
                around = [" ".join(words(width, (seed + copy) * 7919 + j)) for j in range(10)]
                rows.append((seed + copy, "\n".join([*around[:5], *passage, *around[5:]])))
            planted[seed + 2] = width * len(passage)
    mixed = "\n".join(" ".join(words(n, 500 + n)) for n in (2, 1, 40, 3, 4))
    rows += [(1, f"one start\n{mixed}\none end"), (2, f"other start\n{mixed}\nother end")]
    planted[2] = 50
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_words > 0").collect()
    assert {r["doc_id"]: r["removed_words"] for r in got} == planted


def test_contamination_equals_a_plain_search(spark, docs):
    item = " ".join(words(60, 2)[10:40]).title()
    items = spark.createDataFrame([("b", item), ("a", item), ("short", "one TWO"), (None, "its end"), ("none", None)], "item_id string, text string")
    got = found(find_contamination(docs, items))
    assert got[10]["n_hit"] == 30 and got[10]["items"] == ["a", "b"] and got[10]["contaminated"]
    assert got[9]["items"] == ["short"] and got[5]["n_words"] == 0 and not got[5]["contaminated"]
    text = docs.where("doc_id = 10").first()["text"]
    (span,) = got[10]["spans"]
    assert text[span["start"] : span["end"]] == item.lower()
    assert not any(r["contaminated"] for r in find_contamination(docs, items.limit(0)).collect())


def test_pieces_join_to_the_tokens_of_the_text(docs):
    path = tokenizer("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path).where("doc_id is not null and doc_id != 8").collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 4096 for p in pieces)
    for row in docs.where("doc_id is not null and doc_id != 8").collect():
        own = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*reference.encode(row["text"] or "", add_special_tokens=False).ids, 2]
    assert piece_lengths(8205, 4096) == [4096, 4096, 8, 4, 1]


def test_quality_rules_measure_and_judge(spark):
    good = [(i, ". ".join(" ".join(words(12, 100 * i + j)).capitalize() for j in range(8)) + ".") for i in range(60)]
    bad = [(100 + i, " ".join(w + "%%%" for w in words(90, 900 + i))) for i in range(12)]
    odd = [(200, None), (201, ""), (202, "a b c a b c"), (203, "x y\n\nx y\nz")]
    got = found(judge_quality(spark.createDataFrame(good + bad + odd, "doc_id long, text string")))
    assert all(got[i]["kept"] for i, _ in good) and not any(got[i]["kept"] for i, _ in bad + odd)
    assert got[202]["n_repeat_words"] == 6 and got[203]["n_dup_lines"] == 1 and got[203]["word_chars"] == 5
    assert got[100]["n_symbols"] == 270 and got[200]["n_words"] == 0


def test_personal_data_spans_equal_the_patterns(spark):
    text = "Mail a.b@c.org, a@b@c.d.e or @x; 1.2.3.4.5 and 300.1.1.1; card 4111 1111 1111 1111 (4111111111111112), +49 (30) 1234-567. again 30 1234-567"
    plain = [(0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), (3, r"\+[0-9][\x20().0-9-]+[0-9]")]
    spans = base_spans(text)
    for kind, pattern in plain:
        assert [s for s in spans if s[0] == kind] == [(kind, *m.span()) for m in re.finditer(pattern, text)]
    assert [text[a:b] for k, a, b in spans if k in (1, 2)] == ["1.2.3.4", "4111 1111 1111 1111"]
    rows = [(i, text) for i in range(30)] + [(90, None), (91, ""), (92, "1" * 100_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = found(find_personal_data(frame, fit_field(frame)))
    assert got[90]["base"] == got[91]["base"] == got[92]["base"] == []
    assert [text[s["start"] : s["end"]] for s in got[0]["added"] if s["kind"] == "phone"] == ["30 1234-567"]


def test_fluency_equals_a_plain_count(docs):
    rows = [(r["doc_id"], (r["text"] or "").lower().split()) for r in docs.collect()]

    def counted(own):
        return Counter(tuple(own[i - n : i]) for n in (1, 2, 3) for i in range(n, len(own) + 1))

    every = sum((counted(own) for _, own in rows), Counter())
    got = {r["doc_id"]: r["log_score"] for r in score_fluency(docs).collect()}
    for doc_id, own in rows:
        less, rest, total = counted(own), sum(len(x) for _, x in rows) - len(own), 0.0
        for i in range(1, len(own) + 1):
            score = 1 / rest
            for n in range(1, min(i, 3) + 1):
                gram = tuple(own[i - n : i])
                both = every[gram] - less[gram]
                score = both / (every[gram[:-1]] - less[gram[:-1]] if n > 1 else rest) if both else BACKOFF * score
            total += math.log(score)
        assert got[doc_id] == pytest.approx(total)


def test_token_counts_equal_the_public_segmentation(docs):
    path = tokenizer("piece_bpe_32k.model")
    with open(path, "rb") as file:
        raw = file.read()
    from sentencepiece import sentencepiece_model_pb2 as model_pb2

    vocabulary = [(p.piece, p.score) for p in model_pb2.ModelProto.FromString(raw).pieces]
    reference = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    for row in count_tokens(docs, path).join(docs.where("doc_id != 8"), "doc_id").collect():
        expected = len(reference.encode("▁" + row["text"].replace(" ", "▁")).ids) if row["text"] else 0
        assert row["n_tokens"] == expected
    assert Viterbi(raw).text("a  b")[0] == len(reference.encode("▁a▁▁b").ids)


@pytest.fixture(scope="module")
def source(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    got = queries.languages(spark, source).where("held_out").join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, ""), (4, "the")], "doc_id long, text string")
    model = fit_language_model(docs, per_language=50)
    assert [r["lang_pred"] == "und" for r in identify_language(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert found(identify_language(odd, fit_language_model(docs.limit(0))))[4]["lang_pred"] == "und"


def test_samples_hold_the_least_hashes_without_sorting_a_label_in_one_task(spark):
    rows = spark.range(9000).select((F.col("id") % 3).alias("label"), F.xxhash64("id").alias("order"))
    got = hashed_sample(rows, "label", "order", 1500)
    every = sorted((r["label"], r["order"]) for r in rows.collect())
    assert [tuple(r) for r in got] == [x for start in (0, 3000, 6000) for x in every[start : start + 1500]]
    plan = sample_ends(rows, "label", "order", 1500, [0, 1, 2])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") == 3 and "Window" not in plan


def test_quality_of_held_out_documents(spark, source):
    labels = spark.read.parquet(f"{source}/labels.parquet")
    got = queries.quality_scores(spark, source).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in got) > 0.95 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n" * 5000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, fit_line_model(odd, labels)).collect())


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for operator in (near_duplicates, drop_repeated_passages, judge_quality, score_fluency):
        assert operator(none).count() == 0
    assert find_personal_data(none, fit_field(none)).count() == 0


def test_digests_cover_the_spans(spark, source):
    row = queries.personal_data(spark, source).where("n_email = 0 and n_ip = 0 and n_card = 0 and n_phone = 0").first()
    assert row["base_sha256"] == hashlib.sha256(b"").hexdigest() and row["spans"] == ""
