"""Packing sequences into padded batches with little padding.

All sequences of a batch are padded to the length of their bucket.  Dynamic
programming over the histogram of all lengths finds the bucket lengths with the
least padding in total; inside a bucket, as many sequences form a batch as its
token budget holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLOT = 50_000


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` bucket lengths that minimise the padding of all sequences.

    ``lengths`` are distinct and ascending, with ``counts`` sequences each.
    """
    m = len(lengths)
    number, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * lengths)])
    best = np.full(m + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, m)):
        new, choice = best.copy(), np.full(m + 1, -1)
        for j in range(1, m + 1):  # the last bucket so far takes the lengths i..j-1
            cost = best[:j] + (number[j] - number[:j]) * lengths[j - 1] - (total[j] - total[:j])
            i = int(cost.argmin())
            if cost[i] < new[j]:
                new[j], choice[j] = cost[i], i
        best = new
        choices.append(choice)
    borders, j = [], m
    for choice in reversed(choices):
        if choice[j] >= 0:
            borders.append(int(lengths[j - 1]))
            j = choice[j]
    return borders[::-1]


def pack_sequences(
    docs: DataFrame, tokens: Column, max_length: int = 8192, buckets: int = 8, budget: int = 1 << 17, id_column: str = "doc_id"
) -> DataFrame:
    """Deal documents of ``tokens`` tokens each into padded batches.

    Returns a row for each sequence: the id, ``part`` and ``start`` (documents
    longer than ``max_length`` are cut into parts), ``length``,
    ``bucket_length`` to pad to, and ``batch``, a number within its bucket.  A
    batch holds ``budget // bucket_length`` sequences, at least one; only the last
    one of a bucket may hold fewer.

    Documents with NULL or no tokens have no sequence.  Ids may be NULL or
    repeated.  Other columns are dropped.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_column), tokens.cast("long").alias("tokens")).filter("tokens > 0")
    part = F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / max_length).cast("int")))
    start = F.col("part").cast("long") * max_length
    pieces = sized.select(id_column, "tokens", part.alias("part")).select(
        id_column, "part", start.alias("start"), F.least(F.col("tokens") - start, F.lit(max_length)).cast("int").alias("length")
    )
    found = sorted(tuple(r) for r in pieces.groupBy("length").count().collect())  # at most max_length rows
    lengths, counts = np.array(found, np.int64).reshape(-1, 2).T
    borders = best_buckets(lengths, counts, buckets)
    bucket = F.lit(None).cast("int")
    for border in reversed(borders):
        bucket = F.when(F.col("length") <= border, F.lit(border)).otherwise(bucket)

    slots = int(counts.sum()) // ROWS_PER_SLOT + 1
    dealt = pieces.withColumn("bucket_length", bucket).withColumn(
        "slot", F.pmod(F.xxhash64(id_column, "part"), F.lit(slots)).cast("int")
    )
    sizes = dealt.groupBy("bucket_length", "slot").count()
    before = Window.partitionBy("bucket_length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_length", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket_length", "slot").orderBy(id_column, "part")) - 1
    capacity = F.greatest(F.floor(F.lit(budget) / F.col("bucket_length")), F.lit(1))
    return (
        dealt.withColumn("place", place)
        .join(offsets, ["bucket_length", "slot"])
        .select(
            id_column, "part", "start", "length", "bucket_length",
            F.floor((F.col("before") + F.col("place")) / capacity).alias("batch"),
        )
    )
