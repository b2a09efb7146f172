"""Vectorised hashing of text held as UTF-8 bytes in Arrow columns.

A column's texts lie back to back in one buffer.  Polynomial prefix sums over
that buffer (modulo 2^64) give the hash of any byte range in constant time, so
words, shingles and fixed-length windows of a whole batch are hashed by a few
array operations instead of a Python loop per word.

Hashes have 64 bits and stand in for the strings they are made of.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in blocks of about this many bytes, which bounds memory; a longer text has a block of its own.
BLOCK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, 5 modulo 8: powers of it do not repeat early
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def release_memory() -> None:
    """Give freed memory back: Python workers live on from task to task, and share the memory limit of their executor."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_WORD_VALUES = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        ones = np.full(size, _MULTIPLIER, dtype=np.uint64)
        ones[0] = 1
        _powers = np.multiply.accumulate(ones)
        ones[1:] = np.uint64(_INVERSE)
        _inverse_powers = np.multiply.accumulate(ones)
    return _powers, _inverse_powers


class RangeHashes:
    """Hashes of byte ranges of ``data``."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = _BYTE_VALUES[data]
        values *= powers[: len(data)]
        np.cumsum(values, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, first: int, last: int, length: int) -> np.ndarray:
        """Hashes of the windows of ``length`` bytes that start at ``first`` up to ``last``, not included."""
        return mix((self._sums[first + length: last + length] - self._sums[first:last]) * self._inverse[first:last])


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row's text starts and ends; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's texts in blocks: index of the first row, bytes, offsets of the rows within them."""
    data, offsets = column_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end
    release_memory()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased, parted by ASCII white space), and the index of each row's first word."""
    space = np.ones(len(data) + 1, dtype=bool)
    space[:-1] = _SPACE[data]
    begins = ~space[:-1]
    begins[1:] &= space[:-2]
    ends = ~space[:-1] & space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = ~space[inner]  # words do not run on from one row into the next
    ends[inner - 1] = ~space[inner - 1]
    starts = np.flatnonzero(begins)
    return RangeHashes(_LOWER[data]).of(starts, np.flatnonzero(ends) + 1), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Of each row, the sorted distinct hashes of its runs of five words.

    A text of one to four words has one shingle, its whole word sequence; a
    text without words has none.
    """
    for _, data, offsets in blocks(column):
        words, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for i, value in enumerate(_WORD_VALUES):
            runs += words[i: i + len(runs)] * value
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(runs[a: b - SHINGLE_WORDS + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                yield mix((words[a:b] * _WORD_VALUES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
