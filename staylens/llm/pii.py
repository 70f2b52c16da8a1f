"""Personal data by patterns, made consistent within a document by a skip-chain random field."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, slices

KINDS = ("email", "ip", "card", "phone")

# A match can't begin inside a run of digits: if the run's start fails, so does the rest of it.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = str.maketrans("", "", " ().-+")
#: Anything that might be a number of a person: seven digits or more with single signs between them.
_NUMBER = re.compile(r"(?<![0-9])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
#: Digits at the end by which two numbers count as the same one, written with or without a prefix.
TAIL = 7


@dataclass
class FieldWeights:
    """Potentials of the field: of a number's features for each label, of neighbours, and of skip edges."""

    features: np.ndarray  # features x labels, the labels being none and KINDS
    chain: np.ndarray
    skip: np.ndarray


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of the patterns' matches, leftmost first and without overlap in each kind."""
    spans = []
    at = text.find("@")
    free = 0
    while at >= 0:
        start = at
        while start > free and not _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((0, start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_byte(x) for x in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and _is_card(m[0].translate(_DIGITS))]
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(m[0].translate(_DIGITS)) <= 15]
    return spans


def _is_byte(digits: str) -> bool:
    """Whether the number, which may have any number of zeros before it, is at most 255."""
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or "0") <= 255


def _is_card(digits: str) -> bool:
    """The check of Luhn (1960)."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [2 * int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Label, start and end of all numbers: those that a pattern found have its label, others 0."""
    found = sorted((start, end, kind + 1) for kind, start, end in spans if kind)
    out, i = [], 0
    for m in _NUMBER.finditer(text):
        while i < len(found) and found[i][1] <= m.start():
            i += 1
        if i == len(found) or found[i][0] >= m.end():
            out.append((0, *m.span()))
    return sorted([*out, *((kind, start, end) for start, end, kind in found)], key=lambda x: x[1])


def features(text: str, start: int, end: int) -> list[float]:
    """What a number looks like, whatever the patterns say."""
    part = text[start:end]
    n = len(part.translate(_DIGITS))
    return [1.0, n <= 9, 10 <= n <= 12, 13 <= n <= 15, 16 <= n <= 19, n > 19, "+" in part, "(" in part, part.count(".") == 3, " " in part or "-" in part]


def fit_field(docs: DataFrame, size: int = 2000, longest: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> FieldWeights:
    """Learns the potentials from what the patterns find in a bounded sample.

    The sample holds the `size` documents with the least hashes of ids (more only if hashes are equal), of those with seven digits
    in a row and at most `longest` characters. What the patterns miss may still be personal data, so
    such numbers count as none only in part, and edges are learned from numbers found at both ends,
    by how often two labels go together.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    with_numbers = columns(docs, id_col, text_col).where((F.length("text") <= longest) & F.col("text").rlike("[0-9]{3}[-. ]?[0-9]{4}"))
    end = with_numbers.select(order.alias("order")).orderBy("order").limit(size).agg(F.max("order")).first()[0]
    sample = sorted(with_numbers.where(order <= end).select("text").limit(2 * size).collect()) if end is not None else []
    x, y, chain, skip = [], [], np.ones((5, 5)), np.eye(5) + 0.01
    for (text,) in sample:
        found = candidates(text, base_spans(text))
        labels = np.array([label for label, _, _ in found], int)
        x += [features(text, start, end) for _, start, end in found]
        y += labels.tolist()
        near, far = _edges(text, found)
        for table, edges in ((chain, near), (skip, far)):
            for a, b in edges:
                if labels[a] and labels[b]:
                    table[labels[a], labels[b]] += 1
                    table[labels[b], labels[a]] += 1
    targets = np.vstack([[0.6, 0.1, 0.1, 0.1, 0.1], np.eye(5)[1:]])
    x, y = np.array(x, float).reshape(-1, 10), targets[np.array(y, int)]
    weights = np.zeros((10, 5))
    for _ in range(300):
        odds = np.exp(x @ weights - (x @ weights).max(1, keepdims=True, initial=-99.0))
        weights += 2.0 * (x.T @ (y - odds / odds.sum(1, keepdims=True)) - 0.1 * weights) / (len(x) + 10)
    return FieldWeights(weights, _affinity(chain), _affinity(skip))


def _affinity(seen: np.ndarray) -> np.ndarray:
    return np.log(seen / np.sqrt(np.outer(seen.sum(1), seen.sum(0))))


def _edges(text: str, found: list[tuple[int, int, int]]) -> tuple[list, list]:
    """Edges between neighbours, and from each number to the one before with the same last digits."""
    last: dict[str, int] = {}
    far = []
    for i, (_, start, end) in enumerate(found):
        tail = text[start:end].translate(_DIGITS)[-TAIL:]
        if tail in last:
            far.append((last[tail], i))
        last[tail] = i
    return [(i, i + 1) for i in range(len(found) - 1)], far


def infer(weights: FieldWeights, text: str, found: list[tuple[int, int, int]], rounds: int = 10) -> np.ndarray:
    """Probability of each label for each number, by loopy sum-product messages.

    Numbers that a pattern found are fixed. Skip edges carry their labels to other writings of the
    same number, however far away.
    """
    own = np.array([features(text, start, end) for _, start, end in found], float) @ weights.features
    labels = np.array([label for label, _, _ in found])
    own[labels > 0] = np.where(np.eye(5, dtype=bool)[labels[labels > 0]], 0.0, -50.0)
    near, far = _edges(text, found)
    edges = np.array([*near, *far], int).reshape(-1, 2)
    tables = np.concatenate([np.repeat(weights.chain[None], len(near), 0), np.repeat(weights.skip[None], len(far), 0)])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), 5))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
        messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, messages)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def find_personal_data(docs: DataFrame, weights: FieldWeights, sure: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds e-mail addresses, IP addresses, card and phone numbers in whole texts.

    Patterns with checks find the base spans. A skip-chain conditional random field over all numbers
    of a document then adds those that are another writing of a number found elsewhere in it, such
    as a phone number without its country code, where their probability is at least `sure`.

    Returns doc_id and base and added, lists of kind, start and end in characters (end exclusive),
    ordered by kind as in KINDS and then start. Null and empty texts have none.
    """
    docs = columns(docs, id_col, text_col)
    held = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches):
        for batch in slices(batches):
            base, added = [], []
            for text in batch.column(1).to_pylist():
                spans = sorted(base_spans(text)) if text else []
                base.append(_named(spans))
                added.append(_named(_more(held.value, text, spans, sure)) if any(kind for kind, _, _ in spans) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, span), pa.array(added, span)], ["doc_id", "base", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.mapInArrow(find, f"doc_id {kind}, base {spans}, added {spans}")


def _named(spans: list[tuple[int, int, int]]) -> list[dict]:
    return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in spans]


def _more(weights: FieldWeights, text: str, spans: list[tuple[int, int, int]], sure: float) -> list[tuple[int, int, int]]:
    found = candidates(text, spans)
    tails = {text[start:end].translate(_DIGITS)[-TAIL:] for label, start, end in found if label}
    linked = [not label and text[start:end].translate(_DIGITS)[-TAIL:] in tails for label, start, end in found]
    if not any(linked):
        return []
    chances = infer(weights, text, found)
    best = chances[:, 1:].argmax(1)
    return sorted((int(kind), start, end) for (_, start, end), kind, row, new in zip(found, best, chances, linked) if new and row[kind + 1] >= sure)
