"""Language identification with a blended-spectrum string kernel and Nyström landmarks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, slices, string_buffer
from staylens.llm.sampling import hashed_sample

#: Lengths of the byte n-grams in the blended spectrum, and the features they are hashed to.
SPECTRUM = (2, 3, 4)
FEATURES = 1 << 13
UNKNOWN = "und"

#: Capitals become small letters; digits, signs and white space become one kind of gap.
_FOLD = np.array([c + 32 if 65 <= c < 91 else c if c >= 128 or 97 <= c < 123 else 32 for c in range(256)], np.uint8)


@dataclass
class LanguageModel:
    """Kernel ridge regression of each language against the rest."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: np.ndarray) -> np.ndarray:
        """Regression values of rows of normalised n-gram presences, one column for each language."""
        return np.hstack([texts @ self.landmarks.T, np.ones((len(texts), 1), np.float32)]) @ self.weights


def fit_language_model(docs: DataFrame, per_language: int = 600, landmarks: int = 256, longest: int = 20_000, ridge: float = 1e-2, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns languages from a bounded sample of labelled documents.

    For each language the `per_language` documents whose ids have the least hashes are taken, of
    those with 1 to `longest` characters; this bounds what reaches the driver. Every few of them is a
    landmark. The kernel of two texts is the cosine of their n-gram presences. Texts are mapped to
    their kernels with the landmarks, whitened as Nyström's method does, and a ridge regression for
    each language is solved there. Rows without text or language are passed over.
    """
    labelled = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].cast("string").alias("text"), F.xxhash64(docs[id_col].cast("string")).alias("order"))
    labelled = labelled.where(F.length("text").between(1, longest) & F.col("lang").isNotNull())
    sample = hashed_sample(labelled, "lang", "order", per_language)
    names = sorted({row["lang"] for row in sample})
    if not sample:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros((1, 0), np.float32))
    x = presences(*string_buffer(pa.array([row["text"] for row in sample])))
    y = np.array([[1.0 if row["lang"] == name else -1.0 for name in names] for row in sample])
    marks = x[:: max(1, len(x) // landmarks)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    z = np.hstack([(x @ marks.T) @ whiten, np.ones((len(x), 1))])
    solved = np.linalg.solve(z.T @ z + ridge * len(x) * np.diag([*np.full(z.shape[1] - 1, 1.0), 0.0]) + 1e-9 * np.eye(z.shape[1]), z.T @ y)
    return LanguageModel(names, marks, np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicts each text's language: doc_id, lang_pred and score (0 to 1).

    Null texts, texts without any letter, and all texts where no language was learned get "und"
    with score 0. Otherwise the language with the highest regression value wins, the first in order
    of name among equals; its score is the softmax of the values.
    """
    docs = columns(docs, id_col, text_col)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        known = held.value
        for batch in slices(batches):
            data, bounds = string_buffer(batch.column(1))
            lettered = has_letter(data, bounds) if known.languages else np.zeros(batch.num_rows, bool)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if lettered.any():
                values = 4.0 * known.scores(presences(data, bounds))[lettered]
                share = np.exp(values - values.max(1, keepdims=True))
                names[lettered] = np.array(known.languages, object)[values.argmax(1)]
                scores[lettered] = share.max(1) / share.sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(identify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    folded = _FOLD[data]
    ascii_letters = np.concatenate([[0], np.cumsum((folded >= 97) & (folded < 123))])[bounds]
    found = np.diff(ascii_letters) > 0
    for row in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        text = data[bounds[row] : bounds[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(char.isalpha() for char in text)
    return found


def presences(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row for each text: which hashed n-grams occur in it, scaled to length 1."""
    found = np.zeros((len(bounds) - 1, FEATURES), bool)
    folded = _FOLD[data]
    latin = np.flatnonzero(folded[:-1] == 0xC3) + 1  # capitals with accents
    folded[latin[(folded[latin] < 0x9F) & (folded[latin] != 0x97)]] += 0x20
    codes = folded.astype(np.uint32)
    flat = found.reshape(-1)
    base = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64) * FEATURES, np.diff(bounds))
    gram = codes.copy()
    for n in range(2, max(SPECTRUM) + 1):
        gram = (gram[:-1] << np.uint32(8)) | codes[n - 1 :]
        if n in SPECTRUM:
            slot = ((gram * np.uint32(2654435761 + 2 * n)) >> np.uint32(32 - 13)).astype(np.int64)
            inside = base[: len(slot)] == base[n - 1 :]
            flat[(slot + base[: len(slot)])[inside]] = True
    rows = found.astype(np.float32)
    return rows / np.maximum(1, np.sqrt(rows.sum(1, keepdims=True)))
