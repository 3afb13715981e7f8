"""Words and word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bistroflow.llm.bytestrings import SubstringHashes, mix, utf8_buffer

#: Bytes that separate words: the space and the control characters tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words lie before each offset.

    No word crosses an offset, that is, the border between two texts.
    """
    inside = ~SPACES[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``size`` words.

    A-Z count as lower case.  A text of fewer words has its whole sequence as
    its one shingle, and one without words has none.
    """
    data, offsets = utf8_buffer(texts)
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    words = SubstringHashes(data).of(starts, ends)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled += mix(words[k : len(words) - size + 1 + k] + np.uint64(k))
    rolled = mix(rolled)
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            yield mix(np.array([sum(int(x) * (k + 3) for k, x in enumerate(words[a:b])) % (1 << 64)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
