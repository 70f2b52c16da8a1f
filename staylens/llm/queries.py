"""Jobs that apply the text operators to whole tables: each takes a session and the tables' folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontamination import find_contamination
from staylens.llm.html_text import extract_text
from staylens.llm.language_id import fit_language_model, identify_language
from staylens.llm.line_dedup import drop_repeated_passages
from staylens.llm.lm_scoring import score_fluency
from staylens.llm.near_dedup import near_duplicates
from staylens.llm.packing import pack_documents
from staylens.llm.pii import KINDS, find_personal_data, fit_field
from staylens.llm.quality_classifier import fit_line_model, score_quality
from staylens.llm.quality_rules import judge_quality
from staylens.llm.resampling import resample
from staylens.llm.token_counts import count_tokens


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(n: int) -> Column:
    """Deals documents into n folds by their ids, the same in any engine."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def fluency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document under the n-grams of all others."""
    return score_fluency(_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    base_sha256 digests what the patterns found and spans lists everything found, both as
    kind:start:end joined by commas.
    """
    docs = _table(spark, source_dir, "documents")
    found = find_personal_data(docs, fit_field(docs))
    order = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _equals(kind)))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"), F.size("added").alias("n_added"))


def _equals(kind: str):
    return lambda found: F.when(found == kind, 1)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return drop_repeated_passages(_table(spark, source_dir, "documents"))


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and whether that makes it unfit."""
    found = find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which document of each group stays."""
    return near_duplicates(_table(spark, source_dir, "documents"), percent=85)


def packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = judge_quality(_table(spark, source_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "good", "kept")


def token_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens of every document under a unigram vocabulary."""
    return count_tokens(_table(spark, source_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    model = fit_language_model(docs.where(_fold(4) != 2))
    return identify_language(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, source_dir, "documents")
    model = fit_line_model(docs, _table(spark, source_dir, "labels").where(_fold(5) != 0))
    return score_quality(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "good_share")


def target_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twentieth of the documents that is most like the benchmark, drawn by importance."""
    return resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), percent=5)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    return extract_text(_table(spark, source_dir, "pages"), ("page_id", "url")).withColumn("n_chars", F.length("text").cast("long"))
