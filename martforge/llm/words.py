"""Words of many texts at once, as numpy arrays over one Arrow string column.

A word is a run of bytes other than space and 0x09-0x0D. Words are identified by a 64-bit hash,
computed for a whole column with a handful of array passes instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
#: Every ASCII character but letters and digits.
_IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _PowerTables:
    """Powers of the hash base, kept between chunks and grown for a text longer than any before."""

    up = _powers(_BASE, 1024)
    down = _powers(_BASE_INVERSE, 1024)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + CHUNK_BYTES // 4)
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Words of consecutive texts: ``text[i]`` is the row of word i, ``first[r]`` row r's first word."""

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def words_of(column: pa.Array, lower: bool = False, bare: bool = False) -> Iterator[Words]:
    """Words of every text, a chunk of about ``CHUNK_BYTES`` at a time (a longer text is one chunk).

    With ``lower`` the keys ignore the case of A-Z; with ``bare`` ASCII punctuation parts words too.
    """
    if not len(column):
        return
    data, bounds = text_bytes(column)
    keys = _BYTE_KEYS[_LOWER] if lower else _BYTE_KEYS
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        chunk, at = data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        inside = ~(_IS_MARK if bare else _IS_SPACE)[chunk]
        edge = np.zeros(len(chunk) + 1, bool)
        edge[at] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _PowerTables.of(len(chunk))
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(keys[chunk] * up, out=sums[1:])
        key = mix((sums[end] - sums[start]) * down[start]) if len(start) else np.zeros(0, np.uint64)
        yield Words(slice(row, stop), chunk, start, end, key, np.searchsorted(start, at))
        row = stop


def endings(words: Words, count: int) -> np.ndarray:
    """A number from 0 to below ``count`` for each word, by its last three bytes, ignoring the case of A-Z."""
    key = np.zeros(len(words.end), np.int64)
    for back in (1, 2, 3):
        at = words.end - back
        held = at >= words.start
        key = key * 257 + np.where(held, _LOWER[words.data[np.where(held, at, 0)]] + 1, 0) if len(at) else key
    return key % count


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every run of ``size`` words within a text, and the index of each run's first word.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    n, counts = len(words.key), words.counts
    place = np.arange(n) - np.repeat(words.first[:-1], counts)
    left = np.repeat(counts, counts) - place
    key = np.zeros(n, np.uint64)
    for i in range(size):
        held = np.flatnonzero(left > i)
        key[held] = mix(key[held] * np.uint64(0xD6E8FEB86659FD93) + words.key[held + i])
    whole = (left >= size) | (place == 0)
    return key[whole], np.flatnonzero(whole)
