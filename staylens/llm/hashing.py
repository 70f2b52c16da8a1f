"""Vectorised hashes of the words in UTF-8 text."""

from functools import lru_cache

import numpy as np

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])

_STEP = 0x5851F42D4C957F2D
_SEED = 20240229


@lru_cache(maxsize=4)
def _values(separators: bytes) -> np.ndarray:
    """A random value for each byte; capitals A-Z share that of their small letters, separators have 0."""
    values = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Bytes of text hashed at once, unless a single word is longer; this bounds the tables and arrays.
WINDOW = 1 << 18

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd constant and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(max(size, WINDOW), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashed(values: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each of the words that begin at `starts`; it doesn't depend on where a word stands."""
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin, last, end = starts[first], len(starts), len(data)
        if end - begin > WINDOW:
            last = max(first + 1, int(np.searchsorted(starts, begin + WINDOW, "right")) - 1)
            end = starts[last] if last < len(starts) else end
        at = starts[first:last] - begin
        power, inverse = _power_tables(end - begin)
        found[first:last] = np.add.reduceat(values[data[begin:end]] * power[: end - begin], at) * inverse[at]
        first = last
    return mix(found)


def word_starts(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITESPACE) -> np.ndarray:
    """Where words begin in a run of documents."""
    inside = (_values(separators) != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a run of documents.

    `data` holds the documents' bytes one after another, `bounds` where each begins and ends.
    Returns a 64-bit hash for each word, where each word starts, and for each document the number
    of words before it, ending with the total. Letters A-Z count as small letters.
    """
    starts = word_starts(data, bounds, separators)
    counts = np.searchsorted(starts, bounds)
    return _hashed(_values(separators), data, starts), starts, counts


def segment_hashes(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like word_hashes, for runs of bytes of one kind; bytes of kind 0 separate, and capitals differ."""
    own = kinds[data]
    begins = own != 0
    begins[1:] &= own[1:] != own[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = own[heads] != 0
    starts = np.flatnonzero(begins)
    counts = np.searchsorted(starts, bounds)
    values = np.where(kinds != 0, mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
    return _hashed(values, data, starts), starts, counts


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n neighbouring words; runs across documents are for the caller to skip."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = (total + words[i : len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return mix(total)
