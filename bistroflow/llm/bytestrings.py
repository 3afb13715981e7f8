"""Texts of a batch as one byte array, and hashes of its substrings.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets, so
numpy can treat a whole batch at once instead of looping over characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the offsets between them; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def cuts(texts: pa.Array, max_bytes: int = 1 << 19, row_bytes: int = 64) -> Iterator[tuple[int, int]]:
    """Starts and lengths of runs of ``texts`` with about ``max_bytes`` each, one text at least.

    Numpy needs several numbers a byte, so this bounds a task's memory
    whatever the length of the texts (a single text is never cut), and keeps
    its arrays in the processor's cache.  Every text counts as ``row_bytes`` more.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(lengths.astype(np.int64) + row_bytes) // max_bytes
    borders = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(slot)]
    return ((a, b - a) for a, b in zip(borders, borders[1:]) if b > a)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each."""
    for batch in batches:
        for start, length in cuts(batch.column(column), max_bytes):
            yield batch.slice(start, length)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, grown by doubling and kept."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    if len(table) <= 1 << 23:
        _powers[base] = table
    return table[:n]


class SubstringHashes:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        spread = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
        np.cumsum(spread[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[start:end]``, the same wherever equal bytes stand."""
        return mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])

    def all_of_length(self, n: int) -> np.ndarray:
        """Hashes of the strings of ``n`` bytes that start at each position."""
        count = len(self.sums) - n
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[n:] - self.sums[:count]) * _power(_INVERSE, count))
