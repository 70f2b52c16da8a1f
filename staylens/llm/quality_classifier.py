"""Document quality from a conditional random field over lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, slices, string_buffer
from staylens.llm.hashing import mix, word_hashes
from staylens.llm.sampling import hashed_sample

#: What is measured of each line, see line_features.
MEASURES = 8
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) < 91)
_LETTERS = _UPPER | (np.arange(256) >= 97) & (np.arange(256) < 123) | (np.arange(256) >= 0xC3)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) < 58)


@dataclass
class LineModel:
    """Weights of a linear-chain field with the labels bad and good."""

    emission: np.ndarray  # of a line's features, for good against bad
    transition: np.ndarray  # 2 x 2, from the line before
    offset: float  # added to the log odds of a document's share of good text
    slope: float


def fit_line_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500, longest: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Learns which lines are good from documents labelled 1 (good) or 0.

    A bounded sample is used: for each label the `per_label` documents whose ids have the least
    hashes, of those with at most `longest` characters. Every line carries its document's label.
    Rows without id or label are passed over.
    """
    marked = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    labelled = columns(docs, id_col, text_col).join(marked, "doc_id").where(F.length("text") <= longest)
    sample = hashed_sample(labelled.select("text", "label", F.xxhash64(F.col("doc_id").cast("string")).alias("order")), "label", "order", per_label)
    if len({row["label"] for row in sample}) < 2:
        return LineModel(np.zeros(3 * MEASURES + 1), np.zeros((2, 2)), 0.0, 1.0)
    x, lines, sizes = line_features(*string_buffer(pa.array([row["text"] for row in sample])))
    y = np.array([row["label"] for row in sample])
    model = LineModel(*_fit_field(x, lines, y), 0.0, 1.0)
    share = good_share(model, x, lines, sizes)
    model.slope, model.offset = _fit_odds(_log_odds(share), y)
    return model


def score_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores whole texts from 0 (bad) to 1 (good): doc_id, score and good_share.

    Forward-backward passes give each line's probability of being good. Their mean, weighted by the
    lines' lengths, is good_share, and score is the calibrated probability of the label 1. Null and
    empty texts count as one empty line.
    """
    docs = columns(docs, id_col, text_col)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in slices(batches):
            share = good_share(held.value, *line_features(*string_buffer(batch.column(1))))
            odds = held.value.slope * _log_odds(share) + held.value.offset
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds))), pa.array(share)], ["doc_id", "score", "good_share"])

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, good_share double")


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the number of lines of each document, and the bytes of each line.

    A line is measured by its shares of symbols, capitals and digits, of words that came before in it,
    of very long words, by its length, and by whether it is empty; the measures of the lines before
    and after it follow, and a constant.
    """
    breaks = np.flatnonzero(data == 10)
    heads = np.concatenate([bounds[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
    order = np.lexsort((heads, owner))
    heads, owner = heads[order], owner[order]
    lines = np.bincount(owner, minlength=len(bounds) - 1)
    ends = np.concatenate([heads[1:], [len(data)]])
    ends = np.minimum(ends, bounds[owner + 1])
    size = np.maximum(ends - heads, 1)

    def counted(table):
        total = np.concatenate([[0], np.cumsum(table[data])])
        return total[ends] - total[heads]

    words, starts, _ = word_hashes(data, bounds)
    line = np.searchsorted(heads, starts, "right") - 1
    n = np.bincount(line, minlength=len(heads))
    keys = words ^ mix(line.astype(np.uint64))
    place = np.argsort(keys)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[place[1:]] != keys[place[:-1]]
    distinct = np.bincount(line[place[fresh]], minlength=len(heads))
    letters = counted(_LETTERS)
    some = np.maximum(n, 1)
    own = np.column_stack([
        np.minimum(1, 4 * counted(_SYMBOLS) / some),
        counted(_UPPER) / np.maximum(letters, 1) > 0.5,
        np.minimum(1, 4 * counted(_DIGITS) / size),
        (some - distinct) / some,
        (n > 8) & (distinct < 0.5 * n),
        np.minimum(1, letters / some / 20),
        np.minimum(1, np.log1p(n) / 6),
        n == 0,
    ]).astype(np.float64)
    first = np.cumsum(lines) - lines
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[first + lines - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), lines, size


def marginals(emission: np.ndarray, transition: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each transition.

    All documents advance together, the ones with most lines first, so a step handles every
    document that is long enough.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    active = np.searchsorted(-lines[order], -np.arange(lines.max()), "left")
    local = np.exp(np.column_stack([-emission, emission]) / 2 - np.abs(emission[:, None]) / 2)
    moves = np.exp(transition - transition.max())
    ahead, behind = np.empty_like(local), np.empty_like(local)
    for t, n in enumerate(active):
        at = first[:n] + t
        step = local[at] * (ahead[at - 1] @ moves if t else 1)
        ahead[at] = step / step.sum(1, keepdims=True)
    behind[first + lines[order] - 1] = 0.5
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 2, -1, -1):
        at = first[: active[t + 1]] + t
        coming = local[at + 1] * behind[at + 1]
        both = ahead[at][:, :, None] * moves * coming[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        step = coming @ moves.T
        behind[at] = step / step.sum(1, keepdims=True)
    joint = ahead * behind
    return joint[:, 1] / joint.sum(1), pairs


def good_share(model: LineModel, x: np.ndarray, lines: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    good, _ = marginals(x @ model.emission, model.transition, lines)
    first = np.cumsum(lines) - lines
    return np.add.reduceat(good * sizes, first) / np.add.reduceat(sizes, first)


def _fit_field(x: np.ndarray, lines: np.ndarray, y: np.ndarray, steps: int = 150, ridge: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Maximises the likelihood of the line labels by Adam steps."""
    label = np.repeat(y, lines).astype(float)
    seen = np.diag([(lines - 1)[y == 0].sum(), (lines - 1)[y == 1].sum()]).astype(float)
    weights = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        good, pairs = marginals(x @ weights[:-4], weights[-4:].reshape(2, 2), lines)
        slope = np.concatenate([x.T @ (label - good), (seen - pairs).ravel()]) - ridge * weights
        slope /= len(label)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights += 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _fit_odds(odds: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, by Newton's method."""
    z, w = np.column_stack([odds, np.ones_like(odds)]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-z @ w))
        curve = (z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(2)
        w += np.linalg.solve(curve, z.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])
