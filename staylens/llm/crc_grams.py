"""CRC-32 checksums of all runs of words in a text, from one scan of its bytes."""

import zlib
from functools import lru_cache
from itertools import accumulate

import numpy as np

_DIGIT = 64
#: Bytes between two checksums that zlib works out; those in between are filled in for many such stretches at once.
_STRETCH = 256


@lru_cache(maxsize=1)
def _zero_byte() -> np.ndarray:
    """What one more zero byte makes of a checksum's register, by its lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _applied(operator: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map over GF(2), given as its results for each value of each of the four bytes."""
    return operator[0][values & 255] ^ operator[1][values >> 8 & 255] ^ operator[2][values >> 16 & 255] ^ operator[3][values >> 24]


@lru_cache(maxsize=None)
def _shifts(level: int) -> tuple[np.ndarray, np.ndarray]:
    """The map that appends 64**level zero bytes, and those that append 0, 1, ... 63 times as many."""
    same = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if level:
        unit, times = _shifts(level - 1)
        unit = _applied(unit, times[-1])
    else:
        unit = _zero_byte()[same & 255] ^ same >> 8
    every = [same]
    for _ in range(_DIGIT - 1):
        every.append(_applied(unit, every[-1]))
    return unit, np.stack(every)


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that each checksum has in that of its text followed by `lengths` more bytes."""
    found, level = checksums, 0
    while len(lengths) and lengths.any():
        times = _shifts(level)[1].ravel()
        row = lengths % _DIGIT * 1024
        found = times[row + (found & 255)] ^ times[row + 256 + (found >> 8 & 255)] ^ times[row + 512 + (found >> 16 & 255)] ^ times[row + 768 + (found >> 24)]
        lengths, level = lengths // _DIGIT, level + 1
    return found


def running_checksums(line: bytes) -> np.ndarray:
    """The checksum of the first byte, the first two bytes and so on: row i, column k holds that of i * _STRETCH + k + 1 bytes."""
    starts = range(0, max(len(line), 1), _STRETCH)
    before = accumulate((line[i : i + _STRETCH] for i in starts[:-1]), lambda crc, part: zlib.crc32(part, crc), initial=0)
    register = ~np.fromiter(before, np.uint32, len(starts))
    data = np.frombuffer(line.ljust(len(starts) * _STRETCH, b" "), np.uint8).reshape(-1, _STRETCH).T.astype(np.uint32)
    table, found = _zero_byte(), np.empty((_STRETCH, len(starts)), np.uint32)
    for k in range(_STRETCH):
        register = table[(register ^ data[k]) & 255] ^ register >> 8
        found[k] = ~register
    return found.T


def word_run_checksums(texts: list[bytes], to_words: bytes, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Checksums of all runs of 1 to `longest` words, joined by single spaces, in a list of texts.

    `to_words` maps each byte to that of the normalised text, separators to a space. All texts are
    scanned as one line, each word with a space before it, and the running checksums are kept. As
    CRC-32 is linear, that of a run is the running value at its end without what the value at its
    beginning has become by then. Returns the number of words of each text, and for each length of
    run the checksums and the texts that they belong to.
    """
    spaced = [b" ".join([b"", *text.translate(to_words).split()]) for text in texts]
    line = b"".join(spaced)
    running = running_checksums(line)
    begins = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.append(begins[1:], len(line))
    at_begin, at_end = (running[(places - 1) // _STRETCH, (places - 1) % _STRETCH] for places in (begins + 1, ends[: len(begins)]))
    bounds = np.cumsum([0, *map(len, spaced)])
    counts = np.diff(np.searchsorted(begins, bounds))
    owner = np.repeat(np.arange(len(texts)), counts)
    found = []
    for n in range(1, longest + 1):
        first = np.flatnonzero(owner[: max(0, len(owner) - n + 1)] == owner[n - 1 :])
        lengths = ends[first + n - 1] - begins[first] - 1
        found.append((at_end[first + n - 1] ^ shifted(at_begin[first], lengths), owner[first]))
    return counts, found
