"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work_path: str) -> DataFrame:
    """Rows ``(node, component)`` for every linked node but the components' smallest.

    ``links`` has the columns ``a`` and ``b``; the direction doesn't matter, and
    self-links, repeated links and links with a NULL end are ignored.  The component is its smallest node,
    which itself gets no row, so callers left-join and coalesce.

    Every round reconnects each node's larger neighbours to its smallest
    neighbour, and then its smaller ones, until each component is a star
    around its smallest node.  That takes about log(n) rounds, also for long
    chains.  Minima are pre-aggregated, and the joins back to the links are
    ordinary ones whose hot keys Spark splits.  Rounds are written as Parquet
    under ``work_path`` and read back, so a lost executor costs one round.
    """
    spark = links.sparkSession
    edges = _write(
        links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")),
        f"{work_path}/links",
    )
    before, step = _fingerprint(edges), 0
    while before[0]:
        step += 1
        edges = _write(_join_smaller(_join_larger(edges)), f"{work_path}/round-{step}")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _join_larger(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    as_lower = edges.select(F.col("v").alias("u"), F.col("u").alias("larger"))
    return as_lower.join(smallest, "u", "left").select(
        F.col("larger").alias("u"), F.coalesce("m", "u").alias("v")
    ).unionByName(smallest.select("u", F.col("m").alias("v")))


def _join_smaller(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours, and itself, to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(smallest.select("u", F.col("m").alias("v")))


def _write(edges: DataFrame, path: str) -> DataFrame:
    edges.distinct().write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    row = edges.agg(F.count("*"), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.bit_xor(mixed)).first()
    return tuple(row)
