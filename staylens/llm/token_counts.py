"""Token counts by a count-only Viterbi search over a unigram vocabulary."""

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from staylens.llm.arrow import columns, slices

SPACE = "▁"
#: Words whose counts a task remembers, and the longest among them.
REMEMBERED = 600_000
LONGEST_WORD = 48
#: How far below the least score of the vocabulary a character without a piece is scored.
UNKNOWN_PENALTY = 10.0

_WORDS = re.compile(r" *[^ ]+| +$")


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts the pieces of the best unigram segmentation of each text, without making them.

    `vocabulary` is a SentencePiece model file; its pieces and scores are taken as a unigram model.
    The best segmentation has the greatest sum of scores. Of equal ones that with the longer last
    piece wins, at every position, as in the public Unigram tokenizers. A space is put before the text, and
    characters outside the vocabulary count one token for each of their bytes if the model falls
    back to bytes, or one for each run of them.

    Returns doc_id, n_tokens, n_chars and score (the sum) for each row; null and empty texts have 0.
    """
    docs = columns(docs, id_col, text_col)
    with open(vocabulary, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        viterbi = Viterbi(model.value)
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            n, scores = zip(*(viterbi.text(text) if text else (0, 0.0) for text in texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array([len(x or "") for x in texts], pa.int64()), pa.array(scores, pa.float64())],
                ["doc_id", "n_tokens", "n_chars", "score"],
            )

    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_chars long, score double")


class Viterbi:
    """Best score and number of pieces of texts under a unigram vocabulary."""

    def __init__(self, serialized: bytes):
        model = model_pb2.ModelProto.FromString(serialized)
        kinds = model_pb2.ModelProto.SentencePiece
        pieces = {x.piece: x.score for x in model.pieces if x.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.bytes = model.trainer_spec.byte_fallback
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        #: Pieces that go on after a word would make words depend on each other.
        self.separable = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.known: dict[str, tuple[int, float]] = {}

    def text(self, text: str) -> tuple[int, float]:
        text = " " + text
        if not self.separable:
            return self.word(text)
        if len(self.known) > REMEMBERED:
            self.known = {}
        n, total = 0, 0.0
        for word in _WORDS.findall(text):
            found = self.known.get(word)
            if found is None:
                found = self.word(word)
                if len(word) <= LONGEST_WORD:
                    self.known[word] = found
            n += found[0]
            total += found[1]
        return n, total

    def word(self, word: str) -> tuple[int, float]:
        """One pass: matches of the automaton come by their last character."""
        word = word.replace(" ", SPACE)
        best, count, open_run = [0.0], [0], [False]
        matches = self.automaton.iter(word)
        end, found = next(matches, (-1, None))
        for i, char in enumerate(word):
            score, pieces, longest, single, unknown = None, 0, 0, False, False
            while end == i:
                size, own = found
                single = single or size == 1
                total = best[i + 1 - size] + own
                if score is None or total > score or total == score and size > longest:
                    score, pieces, longest = total, count[i + 1 - size] + 1, size
                end, found = next(matches, (-1, None))
            if not single and (score is None or best[i] + self.unknown > score):
                score, unknown = best[i] + self.unknown, True
                pieces = count[i] + (len(char.encode("utf-8", "surrogatepass")) if self.bytes else 0 if open_run[i] else 1)
            best.append(score)
            count.append(pieces)
            open_run.append(unknown)
        return count[-1], best[-1]
