"""Turns a table of documents into training sequences, one stage after another.

Each stage takes a session, the documents its predecessor kept, and the folder of the source tables.
All but the last return documents with the columns they came with.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from staylens.llm.arrow import stored
from staylens.llm.decontamination import find_contamination
from staylens.llm.line_dedup import drop_repeated_passages
from staylens.llm.near_dedup import near_duplicates
from staylens.llm.packing import pack_documents
from staylens.llm.quality_rules import judge_quality
from staylens.llm.queries import tokenizer_path


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _row_key() -> Column:
    """Names rows by id and text, as ids may repeat."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _only(docs: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The keyed documents whose keys are in `rows`."""
    return docs.join(rows.select(F.col("doc_id").alias(key)), key, "left_semi")


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, those without text among them; all columns stay as they are."""
    key = _unused(docs, "row")
    keyed = docs.withColumn(key, _row_key())
    return _only(keyed, key, judge_quality(keyed, id_col=key).where("kept")).select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that stand in an earlier document; documents of which nothing is left go.

    The other columns travel with the text, maps as lists of their entries.
    """
    maps = {f.name for f in docs.schema.fields if isinstance(f.dataType, MapType)}
    key = _unused(docs, "row")
    others = [F.map_entries(c).alias(c) if c in maps else F.col(c) for c in docs.columns if c != "text"]
    cut = drop_repeated_passages(docs.withColumn(key, F.struct(*others)), id_col=key).where("removed_words = 0 or removed_words < n_words")
    held = {c: F.map_from_entries(F.col("doc_id")[c]) if c in maps else F.col("doc_id")[c] for c in docs.columns if c != "text"}
    rest = held | {"text": F.col("text")} | ({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})
    return cut.select(*(rest[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates; of repeated rows one stays as well."""
    key = _unused(docs, "row")
    keyed = docs.withColumn(key, _row_key())
    return _only(keyed, key, near_duplicates(keyed, percent=80, id_col=key).where("kept")).dropDuplicates([key]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold too much of a benchmark; those without text stay."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    key = _unused(docs, "row")
    keyed = docs.withColumn(key, _row_key())
    return _only(keyed, key, find_contamination(keyed, benchmark, id_col=key).where("not contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts the documents into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_passages),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
