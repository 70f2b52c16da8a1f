"""The stages that turn documents into training sequences, each on rows made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, lines=8):
    rnd = random.Random(seed)
    sentences = [" ".join("".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randint(3, 9))) for _ in range(12)) for _ in range(lines)]
    return "\n".join(x.capitalize() + "." for x in sentences)


def frame(spark, rows):
    return spark.createDataFrame([(i, text, None, "x", len(text or "")) for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """A folder of tables: documents with odd ones among them, and a benchmark that one of them holds."""
    folder = str(tmp_path_factory.mktemp("tables"))
    copied = prose(1)
    rows = [(i, prose(i)) for i in range(1, 31)]
    rows += [(40, copied), (2, prose(2)), (50, None), (51, ""), (52, "###" * 50), (None, prose(60)), (61, prose(61) + "\n" + prose(90, 3))]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", prose(90, 3)), (None, "no id"), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(docs):
    return sorted((row["doc_id"] for row in docs.select("doc_id").collect()), key=str)


def test_near_duplicates_leave_one_row_of_each_group(spark, source):
    docs = frame(spark, [(1, prose(1)), (1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(4)), (4, None), (5, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, source)
    assert ids(kept) == [1, 3, 3, 4, 5] and kept.columns == docs.columns


def test_documents_that_are_four_fifths_alike_are_near_duplicates(spark, source):
    text = [f"word{i}" for i in range(204)]
    other = [f"other{i}" if i in (40, 80, 120, 160) else word for i, word in enumerate(text)]
    docs = frame(spark, [(1, " ".join(text)), (2, " ".join(other))])  # 180 of 220 runs of words are shared
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, source)) == [1]


def test_contaminated_documents_go_and_clean_ones_stay(spark, source):
    docs = frame(spark, [(1, prose(1)), (2, prose(90, 3)), (3, None)])
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, source)) == [1, 3]


def test_passages_are_cut_out_of_later_documents(spark, source):
    docs = frame(spark, [(1, prose(1)), (2, prose(2) + "\n" + prose(1)), (3, prose(1)), (4, None)])
    cut = {row["doc_id"]: row for row in corpus_pipeline.drop_passages(spark, docs, source).collect()}
    assert sorted(cut) == [1, 2, 4] and cut[2]["text"].strip() == prose(2) and cut[2]["n_chars"] == len(cut[2]["text"])


def test_all_stages_in_turn(spark, source):
    pieces = corpus_pipeline.run(spark, source).collect()
    assert {p["doc_id"] for p in pieces} == {*range(1, 31), None}
    lengths = {}
    for p in pieces:
        lengths[p["doc_id"]] = lengths.get(p["doc_id"], 0) + p["length"]
    assert all(lengths[p["doc_id"]] == p["doc_tokens"] for p in pieces)


def test_empty_tables_pass_all_stages(spark, source):
    docs = frame(spark, [(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0


def test_other_columns_pass_the_filtering_stages_unchanged(spark, source):
    """Columns may have the helpers' names, hold maps, or be null; n_chars may be missing."""
    rows = [(i, prose(100 + i, 12), f"r{i}", {"a": i} if i % 2 else None, [i], None) for i in range(1, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, tags map<string,int>, words array<int>, _row string")
    for stage in (corpus_pipeline.filter_quality, corpus_pipeline.drop_passages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        found = stage(spark, docs, source)
        assert found.columns == docs.columns and found.dtypes == docs.dtypes
        assert sorted(map(tuple, found.collect())) == rows
