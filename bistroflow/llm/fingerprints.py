"""Document fingerprints that can be subtracted from each other.

A text is cut into short paragraphs at line ends and at words chosen by their
hash, so an edit changes only the paragraphs it touches.  Each paragraph's digest
is added to three cells of an invertible Bloom lookup table of fixed size.
Subtracting two tables leaves the differing paragraphs, and peeling, that is
taking out cells with a single digest again and again, recovers them.  If a table
is too small for the difference, both are rebuilt larger until it succeeds; the
counts left in the small table tell about how large.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bistroflow.llm.bytestrings import SubstringHashes, cuts, mix, utf8_buffer
from bistroflow.llm.words import word_spans

CELLS = 24  # of a stored fingerprint; a multiple of 3
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8")])
_CHECK = np.uint64(0xFFFFF)  # the low bits of a digest follow from the others


def compare_versions(*versions: Column) -> Column:
    """Fingerprints of several texts and the likeness of the first to each other one.

    A struct with ``fingerprints`` (Base64 strings, equal for equal texts) and
    ``likeness`` (0 to 1 for every version after the first: the paragraphs in
    both texts as a share of those in either).  NULL counts as empty; two empty
    texts have likeness 1.  Repeated paragraphs count as often as they occur.
    """

    @F.arrow_udf("fingerprints array<string>, likeness array<double>")
    def run(*texts: pa.Array) -> pa.Array:
        prints, likes = [], []
        for start, length in cuts(texts[0]):
            sets = [paragraph_digests(t.slice(start, length)) for t in texts]
            prints += zip(*([_encode(table) for table in _tables(*s, length, CELLS)] for s in sets))
            likes += zip(*(likeness(sets[0], other, length) for other in sets[1:]))
        likes = likes or [()] * len(texts[0])
        arrays = [pa.array(prints, pa.list_(pa.string())), pa.array(likes, pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(arrays, ["fingerprints", "likeness"])

    return run(*versions)


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all paragraphs of all texts, and the number of the text each belongs to.

    The k-th copy of a paragraph within a text has a digest of its own.
    """
    data, offsets = utf8_buffer(texts)
    hashes = SubstringHashes(data)
    first, last, before = word_spans(data, offsets)
    new_line = np.flatnonzero(data == 10)
    chosen = (hashes.of(first, last) & np.uint64(7)) == 0
    begins = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], last[chosen], new_line + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))[: len(begins)]
    owner = np.searchsorted(offsets, begins, side="right") - 1
    digests = hashes.of(begins, ends)
    order = np.lexsort([digests, owner])
    digests, owner = digests[order], owner[order]
    fresh = np.append(True, (np.diff(digests) != 0) | (np.diff(owner) != 0))[: len(digests)]
    copy = np.arange(len(digests)) - np.maximum.accumulate(np.where(fresh, np.arange(len(digests)), 0))
    digests = mix(digests + copy.astype(np.uint64))
    return digests & ~_CHECK | _check(digests), owner


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared paragraphs of ``n`` pairs of texts as a share of all, from subtracted tables."""
    of_a, of_b = np.bincount(a[1], minlength=n), np.bincount(b[1], minlength=n)
    sizes, different = of_a + of_b, np.zeros(n, np.int64)
    open_pairs, cells = np.arange(n), np.full(n, CELLS)
    while len(open_pairs):
        width = int(cells[open_pairs].min())
        now = open_pairs[cells[open_pairs] == width]
        number = np.full(n, -1)
        number[now] = np.arange(len(now))
        tables = []
        for digests, owner in (a, b):
            here = number[owner] >= 0
            tables.append(_tables(digests[here], number[owner[here]], len(now), width))
        count = tables[0]["count"] - tables[1]["count"]
        spread = (count.astype(float) ** 2).sum(axis=1) - 9.0 * (of_a - of_b)[now] ** 2 / width
        digests = tables[0]["digests"] - tables[1]["digests"]
        found, complete = _peel(count, digests, width)
        # In a table this large, digests are only left if they meet in all three cells, as equal ones in one text do.
        left = np.where((count == 0) & (digests != 0), 2, np.abs(count)).sum(axis=1) // 3
        complete |= width >= 16 * sizes[now]
        different[now[complete]] = (found + left)[complete]
        cells[now] = np.where(complete, 0, 3 * np.exp2(np.ceil(np.log2(np.maximum(spread / 5, 2 * width / 3)))).astype(int))
        open_pairs = open_pairs[cells[open_pairs] > 0]
    return np.where(sizes > 0, np.maximum(sizes - different, 0) / np.maximum(sizes + different, 1), 1.0)


def _places(digests: np.ndarray, owner: np.ndarray, cells: int) -> list[np.ndarray]:
    """The three cells of each digest, one in each third of its text's table."""
    third, scattered = np.uint64(cells // 3), mix(digests)
    parts = (scattered & np.uint64(0x1FFFFF), scattered >> np.uint64(21) & np.uint64(0x1FFFFF), scattered >> np.uint64(42))
    return [owner * cells + k * (cells // 3) + (part % third).astype(np.int64) for k, part in enumerate(parts)]


def _tables(digests: np.ndarray, owner: np.ndarray, n: int, cells: int) -> np.ndarray:
    """``n`` tables with the number and the sum (modulo 2**64) of the digests in each cell."""
    place = np.concatenate(_places(digests, owner, cells))
    tables = np.zeros(n * cells, _CELL)
    tables["count"] = np.bincount(place, minlength=n * cells)
    for shift in (np.uint64(0), np.uint64(32)):  # float sums of 32-bit halves are exact
        half = np.tile((digests >> shift & np.uint64(0xFFFFFFFF)).astype(float), 3)
        tables["digests"] += np.bincount(place, half, n * cells).astype(np.uint64) << shift
    return tables.reshape(n, cells)


def _check(digests: np.ndarray) -> np.ndarray:
    return mix(digests >> np.uint64(20)) & _CHECK


def _peel(count: np.ndarray, digests: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Take single digests out of subtracted tables, in place, until none is left.

    Returns how many digests came out of each table, and whether it ended empty.
    Every digest taken out empties a cell for good.  Only a sum of several that
    passes for a single one can go in and out forever, so a table is given up once
    more digests came out than it has cells.
    """
    n = len(count)
    count, digests = count.reshape(-1), digests.reshape(-1)
    found = np.zeros(n, np.int64)
    look = np.flatnonzero(np.abs(count) == 1)
    while len(look):
        digest = np.where(count[look] == 1, digests[look], np.uint64(0) - digests[look])
        own_place = np.any([place == look for place in _places(digest, look // cells, cells)], axis=0)
        single = own_place & (_check(digest) == digest & _CHECK)
        look, digest = look[single], digest[single]
        sign, owner = count[look], look // cells
        order = np.lexsort([digest, owner])
        once = order[np.append(True, (np.diff(digest[order]) != 0) | (np.diff(owner[order]) != 0))[: len(order)]]
        digest, sign, owner = digest[once], sign[once], owner[once]
        found += np.bincount(owner, minlength=n)
        touched = _places(digest, owner, cells)
        for place in touched:
            np.subtract.at(count, place, sign)
            np.subtract.at(digests, place, np.where(sign == 1, digest, np.uint64(0) - digest))
        touched = np.unique(np.concatenate(touched))
        look = touched[(np.abs(count[touched]) == 1) & (found[touched // cells] <= cells)]
    return found, ((count == 0) & (digests == 0)).reshape(n, cells).all(axis=1) & (found <= cells)


def _encode(table: np.ndarray) -> str:
    return base64.b64encode(table.tobytes()).decode()
