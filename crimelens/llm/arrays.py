"""Numpy building blocks that work on the text of many rows at once.

The text of an Arrow column is one run of UTF-8 bytes with row offsets. The
functions here find words, hash words and byte strings, and take moving
minima over such a run without a Python step per word or byte. Hashes are
polynomials over random byte values modulo 2**64, so the hash of any stretch
of bytes comes from two prefix sums; ``mix`` spreads their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; numpy needs some ten times as much memory.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z if asked."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.ones(1 << bits, dtype=np.uint64)
    step, n = base, 1
    while n < len(powers):
        powers[n : 2 * n] = powers[:n] * np.uint64(step)
        step, n = step * step % (1 << 64), 2 * n
    return powers


class StretchHashes:
    """Hashes of any stretches of one run of bytes."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        bits = max(20, int(len(data) + 1).bit_length())
        self.inverse = _powers(_INVERSE, bits)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(byte_values(fold_case)[data] * _powers(_BASE, bits)[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of every stretch of this length, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, null being empty, and the offsets of its rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer row stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(total):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=4)
def _members(breaks: bytes) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(breaks)] = False
    return inside


class Words:
    """The words of many rows: maximal runs of bytes other than ``breaks``.

    ``starts`` and ``ends`` are byte positions, ``hashes`` ignore the case of
    A-Z, and the words of row ``i`` are ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: bytes = WORD_BREAKS):
        inside = _members(breaks)[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | first[1:-1]
        closes[:-1] &= ~inside[1:] | first[1:-1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.stretches = StretchHashes(data, fold_case=True)
        self.hashes = self.stretches.of(self.starts, self.ends)


def moving_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
