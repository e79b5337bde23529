"""Words of many texts at once: positions and hashes from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
#: Blank characters: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: A random number for each byte, and an odd base with its inverse modulo 2**64.
VALUES = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words (runs of non-blank bytes, A-Z lower-cased) of a few whole texts laid end to end.

    ``start`` and ``end`` are byte positions, ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    powers = np.ones((2, 1), dtype=np.uint64)

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = LOWER[data]
        blank = BLANK[data]
        starts_text = np.zeros(len(data) + 1, dtype=bool)
        starts_text[offsets] = True
        before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        before[1:], after[:-1] = blank[:-1], blank[1:]
        self.start = np.flatnonzero(~blank & (before | starts_text[:-1]))
        self.end = np.flatnonzero(~blank & (after | starts_text[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        if Words.powers.shape[1] <= len(data):
            size = len(data) + CHUNK_BYTES
            Words.powers = np.stack([np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, dtype=np.uint64)])
                                     for b in (BASE, INVERSE)])
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(VALUES[self.data] * Words.powers[0, :len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same for equal bytes anywhere."""
        return mixed((self.sums[end] - self.sums[start]) * Words.powers[1, start] + (end - start).astype(np.uint64))


def word_chunks(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    """The words of an Arrow string column, in runs of whole texts of about ``CHUNK_BYTES``; null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        to = min(to, n)
        yield slice(at, to), Words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


class SequenceHashes:
    """64-bit hashes of runs of consecutive items, such as words, from the items' own hashes."""

    def __init__(self, items: np.ndarray):
        self.sums = np.zeros(len(items) + 1, dtype=np.uint64)
        np.cumsum(items * Words.powers[0, :len(items)], out=self.sums[1:])

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The hash of items ``first`` up to, not with, ``last``."""
        return mixed((self.sums[last] - self.sums[first]) * Words.powers[1, first] + (last - first).astype(np.uint64))
