"""Removal of passages that repeat across documents, by overlapping windows of lines."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, slices, string_buffer
from staylens.llm.hashing import word_starts
from staylens.llm.skew import join_totals


def drop_repeated_passages(docs: DataFrame, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes passages of whole lines that also stand in an earlier document or earlier in the text.

    From each line on, and up to each line, the shortest window of lines with `min_words` words is
    taken. Every line of a repeated passage with that many words lies in a window that is wholly
    inside the passage, so passages are found up to their edges, whatever the length of their lines.
    Windows are equal where a digest of their bytes is, so a copy with other capitals or blank lines
    is another passage. Of equal windows the first stays, in order of id; the lines of the others go.
    Where a text repeats the lines just before, one period of them stays.

    Returns for each row doc_id, text (what is left), n_words, removed_words and removed (start and
    end of each removed passage in the UTF-8 bytes of the text). Null and empty texts stay as they
    are. Repeated rows, of equal id and text, count as one document and are treated alike.
    """
    docs = columns(docs, id_col, text_col).withColumn("key", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    windows = docs.mapInArrow(_windows(min_words), f"doc_id {kind}, key long, start int, end int, digest binary").distinct()
    place = F.struct("doc_id", "key", "start")
    equal = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = join_totals(windows, equal, "digest", F.struct("key", "start")).where(~place.eqNullSafe(F.col("first")))

    found = repeats.groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "end")).alias("windows"))
    found = found.select(F.col("doc_id").alias("owner_id"), F.col("key").alias("owner_key"), "windows")
    beside = docs.join(found, docs["key"].eqNullSafe(found["owner_key"]) & docs["doc_id"].eqNullSafe(found["owner_id"]), "left")
    spans = "array<struct<start:int,end:int>>"
    return beside.select("doc_id", "text", "windows").mapInArrow(_cut, f"doc_id {kind}, text string, n_words long, removed_words long, removed {spans}")


def _windows(min_words: int):
    def windows(batches):
        for batch in slices(batches):
            data, bounds = string_buffer(batch.column(1))
            starts = word_starts(data, bounds, b"\n")
            if not len(starts):
                continue
            owner = np.searchsorted(bounds, starts, "right") - 1
            breaks = np.append(np.flatnonzero(data == 10), len(data))
            ends = np.minimum(breaks[np.searchsorted(breaks, starts)], bounds[owner + 1])
            before = np.searchsorted(word_starts(data, bounds), np.append(starts, len(data)))
            before, after = before[:-1], before[1:]

            lines = np.arange(len(starts))
            last = np.searchsorted(after, before + min_words)
            first = np.searchsorted(before, after - min_words, "right") - 1
            onward = last < len(lines)
            onward[onward] = owner[last[onward]] == owner[onward]
            # a window that is the shortest in both directions is taken once
            upto = (first >= 0) & (owner[first] == owner) & (last[first] != lines)
            begin = np.concatenate([starts[onward], starts[first[upto]]])
            end = np.concatenate([ends[last[onward]], ends[upto]])
            own = np.concatenate([owner[onward], owner[upto]])

            held = memoryview(data)
            digests = [blake2b(held[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist())]
            rows = pa.array(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(2).take(rows), *(pa.array((x - bounds[own]).astype(np.int32)) for x in (begin, end)), pa.array(digests, pa.binary())],
                ["doc_id", "key", "start", "end", "digest"],
            )

    return windows


def _cut(batches):
    for batch in slices(batches):
        data, bounds = string_buffer(batch.column(1))
        words = word_starts(data, bounds)
        n = np.diff(np.searchsorted(words, bounds))
        texts, gone, spans = batch.column(1).to_pylist(), [], []
        for row, windows in enumerate(batch.column(2).to_pylist()):
            held = data[bounds[row] : bounds[row + 1]].tobytes() if windows else b""
            found = _joined(windows or [], held)
            if found:
                texts[row] = _without(held, found).decode("utf-8")
            edges = np.searchsorted(words, bounds[row] + np.array(found, np.int64).reshape(-1, 2))
            gone.append(int((edges[:, 1] - edges[:, 0]).sum()))
            spans.append([{"start": a, "end": b} for a, b in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["doc_id", "text", "n_words", "removed_words", "removed"],
        )


def _joined(windows: list[dict], held: bytes) -> list[list[int]]:
    """Start and end of each passage that windows cover with nothing but line breaks between them."""
    passages: list[list[int]] = []
    for window in sorted(windows, key=lambda x: x["start"]):
        if passages and not held[passages[-1][1] : window["start"]].strip(b"\n"):
            passages[-1][1] = max(passages[-1][1], window["end"])
        else:
            passages.append([window["start"], window["end"]])
    return passages


def _without(held: bytes, found: list[list[int]]) -> bytes:
    """The text without the passages and without the line break after each."""
    kept, at = [], 0
    for start, end in found:
        kept.append(held[at:start])
        at = end + (held[end : end + 1] == b"\n")
    return b"".join([*kept, held[at:]])
