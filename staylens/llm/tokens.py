"""Token ids of many texts through a tokenizer that never joins words across white space."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from staylens.llm.arrow import string_buffer
from staylens.llm.hashing import segment_hashes

#: Pieces of text whose ids a task remembers.
REMEMBERED = 600_000

#: Spaces and line breaks separate pieces; letters are apart from all other characters.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[10, 32]] = 0
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LATIN = 0xC3  # the first byte of the letters with accents in Latin-1


def read_tokenizer(path: str) -> str:
    """The tokenizer's description, to be sent to the executors; it has a fixed size."""
    return Path(path).read_text(encoding="utf-8")


class WordIds:
    """Encodes texts piece by piece and remembers the pieces, so that each is tokenised about once.

    Made for tokenizers that lower case, drop white space, and separate letters, digits and other
    characters. Texts whose pieces might depend on each other are encoded whole: those with
    characters beyond Latin letters, apostrophes (they may begin a suffix), or special tokens.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[int, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __call__(self, column: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        data, bounds = string_buffer(column)
        whole = _dependent(data, bounds)
        hashes, starts, counts = segment_hashes(data, bounds, _KINDS)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            at = first[new]
            ends = np.append(starts, len(data))[at + 1]
            texts = [data[a:b].tobytes().decode("utf-8", "replace").rstrip(" \n") for a, b in zip(starts[at], ends)]
            self.known |= zip([keys[i] for i in new], self._encoded(texts))
        ids = [self.known[key] for key in keys]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        begins = np.cumsum(sizes) - sizes
        length = sizes[which]
        before = np.concatenate([[0], np.cumsum(length)])
        place = np.arange(before[-1]) + np.repeat(begins[which] - before[:-1], length)
        out = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        cuts = (4 * before[counts]).tolist()
        found = [out[a:b] for a, b in zip(cuts, cuts[1:])]
        for row in np.flatnonzero(whole):
            found[row] = self._whole([data[bounds[row] : bounds[row + 1]].tobytes().decode("utf-8")])[0]
        return found

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """Runs of letters are encoded many at a time and cut where a word ends."""
        found: list[bytes] = [b""] * len(pieces)
        letters = [i for i, x in enumerate(pieces) if x.isalpha()]
        others = [i for i, x in enumerate(pieces) if not x.isalpha()]
        for i, ids in zip(others, self._whole([pieces[i] for i in others])):
            found[i] = ids
        for start in range(0, len(letters), 500):
            part = letters[start : start + 500]
            (held,) = self._whole([" ".join([pieces[i] for i in part])])
            ends = np.flatnonzero(self.ends[np.frombuffer(held, "<u4")]) + 1
            if len(ends) == len(part):
                cuts = [0, *(4 * ends).tolist()]
                own = [held[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                own = self._whole([pieces[i] for i in part])
            for i, ids in zip(part, own):
                found[i] = ids
        return found


def _dependent(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts hold anything but ASCII and Latin letters, or an apostrophe, or <|."""
    before = np.concatenate([[0], data[:-1]]).astype(np.uint8)
    accent = before == _LATIN
    odd = (data >= 128) & (data != _LATIN) & ~accent | accent & ((data == 0x97) | (data == 0xB7)) | (data == 39) | (data == 124) & (before == 60)
    rows = np.searchsorted(bounds, np.flatnonzero(odd), "right") - 1
    found = np.zeros(len(bounds) - 1, bool)
    found[rows] = True
    return found
