"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    shard_by: Sequence[str],
    shards: int = 32,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    Rows of a group are first spread over ``shards`` by a hash of
    ``shard_by``; each shard keeps its own best ``k``; the group's top ``k``
    is then taken from at most ``shards * k`` survivors.  The result is
    exact, because every row of the global top ``k`` is in its shard's top
    ``k``, and no window ever holds more than one shard of a group.
    """
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in shard_by]), F.lit(shards))
    first = Window.partitionBy(*group, "_shard").orderBy(*order)
    survivors = (
        df.withColumn("_shard", shard)
        .withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k)
        .drop("_r", "_shard")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
