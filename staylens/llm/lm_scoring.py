"""Stupid-backoff language model scores from the corpus' own n-gram counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, key_runs, slices, string_buffer
from staylens.llm.hashing import mix, ngram_hashes, word_hashes
from staylens.sources.checkpoints import durable

BACKOFF = 0.4
#: Text bytes in a block of documents, unless a single one is longer.
BLOCK_BYTES = 4 << 20
#: Blocks of documents whose requests meet in one part of a count table.
BLOCKS_PER_PART = 4
#: Hashes are this many bits longer than the corpus' number of words, so about one look-up in a million finds a wrong n-gram.
SPARE_BITS = 20


def score_fluency(docs: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores each document by how well the other documents' n-grams predict its words.

    A word's score is the count of its n-gram over that of its context, or BACKOFF times the score
    with a shorter context where the n-gram isn't found (Brants et al., 2007). Counts cover all
    rows but leave out the document itself. A word found nowhere else counts as BACKOFF times once.

    The count tables are partitioned by a hash of the n-gram. Documents travel in blocks of a few
    megabytes. A block asks each part of each table once for its distinct n-grams, with its own
    counts; the part adds up what all blocks sent and answers each with the totals. A frequent
    n-gram so costs one entry for each block, and no row is made for each word.

    Returns doc_id, n_words, log_score (the sum of the natural logarithms) and perplexity for each
    row. Without words log_score is 0 and perplexity null. Repeated rows count as other documents.
    """
    docs = columns(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.mapInArrow(_pack, f"ids array<{kind}>, sizes array<int>, texts binary, words long").withColumn("block", F.monotonically_increasing_id())
    blocks = durable(blocks)
    n_blocks, total = blocks.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    parts = -(-n_blocks // BLOCKS_PER_PART) or 1
    bits = min(64, max(32, int(total).bit_length() + SPARE_BITS))

    asked = blocks.select("block", "sizes", "texts").mapInArrow(_asker(order, parts, bits), "part long, block long, grams binary, counts binary")
    dealt = asked.repartition("part").sortWithinPartitions("part")
    answers = dealt.mapInArrow(_count, "part long, block long, totals binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))
    scored = blocks.join(answers, "block", "left").select("ids", "sizes", "texts", "answers")
    scored = scored.mapInArrow(_scorer(order, parts, bits, total), f"doc_id {kind}, n_words long, log_score double")
    return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))


def _pack(batches):
    for batch in slices(batches, limit=BLOCK_BYTES):
        data, bounds = string_buffer(batch.column(1))
        words = len(word_hashes(data, bounds)[0])
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
        sizes = pa.array([np.diff(bounds).tolist()], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([ids, sizes, pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary()), pa.array([words], pa.int64())], ["ids", "sizes", "texts", "words"])


def _unpacked(sizes: list[int], texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block and the number of words before each document."""
    bounds = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])
    data = np.frombuffer(pa.decompress(texts, int(bounds[-1]), "zstd", asbytes=True), np.uint8) if bounds[-1] else np.empty(0, np.uint8)
    words, _, counts = word_hashes(data, bounds)
    return words, counts


def _grams(words: np.ndarray, counts: np.ndarray, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams within documents as hashes of some bits, and the place of the last word of each."""
    grams = ngram_hashes(words, n)
    owner = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
    inside = owner[: len(grams)] == owner[n - 1 :]
    return mix(grams + np.uint64(n))[inside] >> np.uint64(64 - bits), np.flatnonzero(inside) + n - 1


def _pieces(distinct: np.ndarray, parts: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that sorted hashes fall into, and where each of them begins; only those that occur."""
    return np.unique((distinct >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32), return_index=True)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers by the rank of their bytes, as small ones then leave runs of zeros, and compressed."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _numbers(held: bytes) -> np.ndarray:
    planes = pa.decompress(held[8:], 8 * int.from_bytes(held[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _asker(order: int, parts: int, bits: int):
    def ask(batches):
        for batch in batches:
            for block, sizes, texts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words, counts = _unpacked(sizes, texts)
                for n in range(1, order + 1):
                    distinct, times = np.unique(_grams(words, counts, n, bits)[0], return_counts=True)
                    used, starts = _pieces(distinct, parts, bits)
                    cuts = list(zip(starts, [*starts[1:], len(distinct)]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(used.astype(np.int64) + n * parts, pa.int64()),
                            pa.array(np.full(len(used), block), pa.int64()),
                            pa.array([_packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
                            pa.array([_packed(times[a:b]) for a, b in cuts], pa.binary()),
                        ],
                        ["part", "block", "grams", "counts"],
                    )

    return ask


def _count(batches):
    for run in key_runs(batches, "part"):
        grams = [np.cumsum(_numbers(x), dtype=np.uint64) for x in run.column("grams").to_pylist()]
        counts = np.concatenate([_numbers(x) for x in run.column("counts").to_pylist()])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, counts).astype(np.int64)[which]
        cuts = np.cumsum([len(x) for x in grams])[:-1]
        found = [_packed(x) for x in np.split(totals, cuts)]
        for i in range(0, len(found), 64):
            part = run.slice(i, 64)
            yield pa.RecordBatch.from_arrays([*(part.column(c).combine_chunks() for c in ("part", "block")), pa.array(found[i : i + 64], pa.binary())], ["part", "block", "totals"])


def _scorer(order: int, parts: int, bits: int, total: int):
    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column(0).slice(row, 1).flatten()
                words, counts = _unpacked(batch.column(1)[row].as_py(), batch.column(2)[row].as_py())
                answers = [[] for _ in range(order + 1)]
                for answer in sorted(batch.column(3)[row].as_py() or [], key=lambda x: x["part"]):
                    answers[answer["part"] // parts].append(_numbers(answer["totals"]).view(np.int64))
                owner = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
                others = np.maximum(1, total - np.diff(counts))[owner]
                logs, context = np.zeros(len(words)), others
                for n in range(1, order + 1):
                    grams, places = _grams(words, counts, n, bits)
                    everywhere = np.concatenate([np.zeros(0, np.int64), *answers[n]])
                    _, which = np.unique(grams, return_inverse=True)
                    _, pair, own = np.unique(grams ^ mix(owner[places].astype(np.uint64)), return_inverse=True, return_counts=True)
                    elsewhere = np.zeros(len(words), np.int64)
                    elsewhere[places] = everywhere[which] - own[pair] if len(places) else 0
                    base = context[places] if n == 1 else context[places - 1]
                    seen = elsewhere[places] > 0
                    shorter = np.log(BACKOFF) + (logs[places] if n > 1 else -np.log(others[places]))
                    logs[places] = np.where(seen, np.log(np.maximum(elsewhere[places], 1) / np.maximum(base, 1)), shorter)
                    context = elsewhere
                sums = np.concatenate([[0.0], np.cumsum(logs)])[counts]
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(counts), pa.int64()), pa.array(np.diff(sums))], ["doc_id", "n_words", "log_score"])

    return score
