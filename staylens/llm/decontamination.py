"""Benchmark decontamination with one Aho-Corasick automaton over normalised benchmark texts."""

import pickle
import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, slices
from staylens.sources.checkpoints import durable

#: A word is a run of digits, letters a-z after lowering A-Z, and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_WORD_BYTES = bytes(c + 32 if 65 <= c < 91 else c if c >= 128 or 48 <= c < 58 or 97 <= c < 123 else 32 for c in range(256))
#: Benchmark words in one automaton, which every task holds.
BLOCK_WORDS = 2_000_000


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Finds passages of benchmark items in documents.

    Texts are normalised to words. Every run of `window` words of an item is a pattern; an item with
    fewer words is one pattern. The automaton runs over each document's words once. Words inside a
    match are hit, and their places are mapped back to the original text. Returns for each row of
    `docs` doc_id, n_words, n_hit, items (ids found, as sorted strings), spans (start and end of each
    hit passage in characters) and contaminated: n_hit > 0 and share * n_hit >= n_words.

    Null and empty texts have no words and aren't contaminated. Items without an id or words are
    passed over; of repeated items each id is reported once. A benchmark of more than BLOCK_WORDS
    words is searched for in several passes.
    """
    docs = columns(docs, id_col, text_col)
    items = columns(benchmark, item_col, text_col).where("doc_id is not null and text is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.lit(None).cast("array<long>"), "items": F.array().cast("array<string>")})
    done = False
    for block in _blocks(items.withColumn("doc_id", F.col("doc_id").cast("string")).toLocalIterator(), window):
        if done:
            found = durable(found)
        found = found.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast(block)), f"doc_id {kind}, text string, n_words long, hits array<long>, items array<string>")
        done = True
    spans = "array<struct<start:long,end:long>>"
    return found.mapInArrow(_placer(share), f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans {spans}, contaminated boolean")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _blocks(items, window: int):
    """Pickled pairs of word numbers and patterns, for as many items at a time as fit an automaton."""
    numbers, patterns, size = {}, defaultdict(set), 0
    for item in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(item["text"])]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            patterns[tuple(words[i : i + window])].add(item["doc_id"])
        size += len(words)
        if size > BLOCK_WORDS:
            yield pickle.dumps((numbers, dict(patterns)))
            numbers, patterns, size = {}, defaultdict(set), 0
    yield pickle.dumps((numbers, dict(patterns)))


def _scanner(block):
    def scan(batches):
        numbers, patterns = pickle.loads(block.value)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, items in patterns.items():
            automaton.add_word(pattern, (len(pattern), items))
        automaton.make_automaton()
        for batch in slices(batches):
            n, hits, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = words_of(text)
                n.append(len(words))
                if not patterns or not words or numbers.keys().isdisjoint(words):
                    continue
                matches = list(automaton.iter(tuple([numbers.get(w, 0) for w in words])))
                if matches:
                    hit = np.unique(np.concatenate([np.arange(end + 1 - size, end + 1) for end, (size, _) in matches]))
                    hits[row] = np.union1d(hits[row] or [], hit).astype(np.int64)
                    items[row] = sorted({*items[row], *set().union(*(found for _, (_, found) in matches))})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "hits", "items"],
            )

    return scan


def _placer(share: int):
    def place(batches):
        for batch in slices(batches):
            n_hit, spans = [], []
            for text, hits in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                n_hit.append(len(hits or ()))
                spans.append(_spans(text, hits) if hits else [])
            n = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n_hit, pa.int64()), batch.column(4), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array([h > 0 and share * h >= w for h, w in zip(n_hit, n)], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "items", "spans", "contaminated"],
            )

    return place


def _spans(text: str, hits: list[int]) -> list[dict]:
    """Where runs of neighbouring hit words begin and end in the text."""
    places = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    breaks = [0, *(i for i in range(1, len(hits)) if hits[i] != hits[i - 1] + 1), len(hits)]
    return [{"start": places[hits[a]][0], "end": places[hits[b - 1]][1]} for a, b in zip(breaks, breaks[1:])]
