"""Reproducible shuffling of a table into equal shards.

Rows are numbered in the order of a key.  A keyed Feistel permutation maps each
number to its place in the shuffled order, and the place gives the shard and the
slot in it.  No shuffled order is ever stored: the place of any row, and the row
at any place, follow from the number of rows and the seed.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Permutation:
    """A one-to-one mapping of 0..size-1 onto itself that looks random and can be inverted.

    A number is split into a row and a column of a grid that is hardly larger
    than ``size``.  Each round adds a keyed hash of one half to the other.  A
    number that leaves 0..size-1 is mapped again until it is back (cycle walking).
    """

    size: int
    seed: int = 0
    rounds: int = 8

    @property
    def _grid(self) -> tuple[int, int]:
        high = max(isqrt(self.size), 1)
        return high, max(-(-self.size // high), 1)

    def _hash(self, half: np.ndarray, round_: int) -> np.ndarray:
        """The splitmix64 mixing of a half with the seed and the round."""
        start = (self.seed * self.rounds + round_ + 1) * 0x9E3779B97F4A7C15 % 2**64
        z = half.astype(np.uint64) + np.uint64(start)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))

    def _once(self, numbers: np.ndarray, inverse: bool) -> np.ndarray:
        high, low = self._grid
        halves, sizes = list(np.divmod(numbers, low)), (high, low)
        for k in reversed(range(self.rounds)) if inverse else range(self.rounds):
            changed, size = k % 2, sizes[k % 2]
            step = (self._hash(halves[1 - changed], k) % np.uint64(size)).astype(np.int64)
            halves[changed] = (halves[changed] + (size - step if inverse else step)) % size
        return halves[0] * low + halves[1]

    def _walk(self, numbers: np.ndarray, inverse: bool) -> np.ndarray:
        out = self._once(np.asarray(numbers, np.int64), inverse)
        while (outside := out >= self.size).any():
            out[outside] = self._once(out[outside], inverse)
        return out

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """Places of the given row numbers in the shuffled order."""
        return self._walk(numbers, inverse=False)

    def numbers(self, places: np.ndarray) -> np.ndarray:
        """Row numbers at the given places: the inverse of :meth:`places`."""
        return self._walk(places, inverse=True)


def number_rows(docs: DataFrame, key: str, work_path: str) -> DataFrame:
    """The rows as ``row`` (a struct) with ``number``, from 0 without gaps, in ascending order of ``key``.

    Rows with equal keys are ordered by a hash of their values, NULL keys come
    first.  So the same rows get the same numbers however they are partitioned;
    only rows that are equal throughout may swap theirs.  Rows are dealt into
    ranges, counted in each range and numbered from the counts before it, and
    equal rows are spread over ranges too.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = [F.col("row")[key], F.xxhash64(F.col("row").cast("string")), F.col("read")]
    ranged = (
        docs.select(row.alias("row"), F.monotonically_increasing_id().alias("read"))
        .repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        # The upper bits of this id are the range, the lower 33 the place in it.
        .select("row", F.monotonically_increasing_id().alias("id"))
    )
    ranged.write.parquet(f"{work_path}/ranged")
    ranged = spark.read.parquet(f"{work_path}/ranged").withColumn("range", F.shiftright("id", 33))
    sizes = sorted(tuple(r) for r in ranged.groupBy("range").count().collect())  # a row for each range
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = spark.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)], "range long, before long")
    place = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.join(F.broadcast(offsets), "range").select("row", (F.col("before") + place).alias("number"))


def assign_shards(docs: DataFrame, work_path: str, shards: int = 8, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """All rows with their ``shard`` (from 0) and ``slot`` in it (from 0, without gaps).

    Sizes of shards differ by one row at most, and reading a shard by slot gives
    a random order.  The same rows, ``shards`` and ``seed`` always give the same
    result; see :func:`number_rows` for equal keys and NULL.  An own column named
    ``shard`` or ``slot`` is replaced.  ``work_path`` is a fresh folder that
    holds a copy of the rows.
    """
    numbered = number_rows(docs, key, work_path)
    permutation = Permutation(numbered.count(), seed)

    @F.arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.places(numbers.to_numpy(zero_copy_only=False)))

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    placed = numbered.select("row", place("number").alias("place"))
    return placed.select(
        *kept, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )
