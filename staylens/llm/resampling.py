"""Draws the documents that are most like a target text collection, with some chance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, slices
from staylens.llm.crc_grams import word_run_checksums
from staylens.operators.ordered import positions

#: Small letters, digits and all bytes beyond ASCII are parts of words, capitals A-Z as small letters.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, buckets: int = 10_000, longest: int = 3, min_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """Importance resampling of `docs` towards the distribution of `target` (Xie et al., 2023).

    Features are all runs of up to `longest` words, hashed into `buckets` by their CRC-32. A
    bucket's gain is the logarithm of its smoothed share in the target over that in the documents,
    in thousandths, rounded down; a document's weight is the sum over its features. A Gumbel draw
    made from `seed` and the id is added, and the greatest `percent` of the documents with at least
    `min_words` words are drawn, which is sampling without replacement by importance.

    Returns doc_id, n_features, weight, score and rank for each row; rank counts from 1 and is null
    where a document isn't drawn. Texts without words have no features and weight 0, a null id
    draws like an empty one, ties go to the smaller id, and repeated rows are drawn each by itself.
    Every task sends at most one count for each bucket; of the results only ids and numbers are sorted.
    """
    docs = columns(docs, id_col, text_col)
    gains = _gains(_bucket_counts(docs, buckets, longest), _bucket_counts(columns(target, target_col, target_col), buckets, longest), buckets)
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.mapInArrow(_weigher(gains, longest), f"doc_id {kind}, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    gumbel = F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + gumbel).alias("score"), (F.col("n_words") >= min_words).alias("fit"))
    placed = positions(scored, [F.desc("fit"), F.desc("score"), F.asc("doc_id")], "place")
    wanted = placed.where("fit").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (F.col("place") <= wanted), F.col("place")).alias("rank"))


def _features(batch: pa.RecordBatch, buckets: int, longest: int):
    """The number of words of each text, and for each length of run the bucket and the text of every run."""
    texts = batch.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
    counts, runs = word_run_checksums(texts, WORDS, longest)
    return counts, [(checksums % np.uint32(buckets), owner) for checksums, owner in runs]


def _bucket_counts(docs: DataFrame, buckets: int, longest: int) -> DataFrame:
    """How many features fall into each bucket that has any: bucket, n."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for bucket, _ in _features(batch, buckets, longest)[1]:
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """The gain of every bucket; there are as many numbers as buckets, whatever the size of the tables."""
    both = [np.zeros(buckets), np.zeros(buckets)]
    for held, counts in zip(both, (source, target)):
        for bucket, n in counts.collect():
            held[bucket] = n
    (s, t), (all_s, all_t) = both, (held.sum() for held in both)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def _weigher(gains: np.ndarray, longest: int):
    def weigh(batches):
        for batch in slices(batches):
            counts, runs = _features(batch, len(gains), longest)
            n, weight = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
            for bucket, owner in runs:
                n += np.bincount(owner, minlength=len(counts))
                np.add.at(weight, owner, gains[bucket])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return weigh
