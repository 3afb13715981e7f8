"""Which character n-grams occur in a text, as a vector of zeros and ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bistroflow.llm.bytestrings import cuts, utf8_buffer

#: Bytes of letters and of characters beyond ASCII stay; all others count as a space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts into runs small enough to give each text a row of features."""
    return (texts.slice(start, length) for start, length in cuts(texts, row_bytes=2048))


def presence(texts: pa.Array, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """One row a text of ``2 ** bits`` float32 zeros and ones.

    A one says that some n-gram, of bytes of the lower-cased text and of a
    length in ``orders``, hashes to this column.
    """
    data, offsets = utf8_buffer(pc.utf8_lower(texts))
    codes = _LETTERS[data]
    out = np.zeros((len(texts), 1 << bits), np.float32)
    for n in orders:
        if len(codes) < n:
            continue
        rolled = np.full(len(codes) - n + 1, n, np.uint32)
        for k in range(n):
            rolled = (rolled ^ codes[k : len(codes) - n + 1 + k]) * np.uint32(0x01000193 + 2 * 0x3D4D51C2)
        rolled ^= rolled >> np.uint32(15)
        rolled *= np.uint32(0x9E3779B1)
        rolled >>= np.uint32(32 - bits)
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if end - start >= n:
                out[row, rolled[start : end - n + 1]] = 1
    return out
