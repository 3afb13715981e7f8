"""Approximate nearest neighbours with learned partitions.

On a bounded sample, exact neighbours form a graph, which is split into balanced
parts so that most neighbours share a part.  A small classifier learns to tell
a vector's part from its components.  Every vector is indexed under its most
probable part, queries look in several, and candidates are compared exactly.
How many parts a query tries follows from the recall that the sample shows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 20_000


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer, and how many parts a query should try."""

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]
    probes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        (w1, b1), (w2, b2) = self.layers
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2


def usable_vectors(vectors: DataFrame, dim: int | None = None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, v`` of the vectors that take part: no NULL, zero, non-finite or odd-length ones.

    ``dim`` defaults to the most frequent length, of equal ones the smallest.
    """
    v = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("vec_id"), v.alias("v")).filter(
        F.col("vec_id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    if dim is None:
        lengths = rows.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
        dim = lengths["dim"] if lengths else 0
    return rows.filter(F.size("v") == dim)


def fit_router(
    vectors: DataFrame, k: int = 10, parts: int = 32, sample: int = 8192, recall: float = 0.95, hidden: int = 128
) -> Router | None:
    """Fit on the ``sample`` vectors with the smallest hashes of their ids; None without vectors.

    A quarter of the sample takes no part in training and tells how many parts
    hold the share ``recall`` of its ``k`` nearest neighbours.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").toPandas()["v"]
    if rows.empty:
        return None
    x = np.stack(rows.to_list()).astype(np.float32)
    rng = np.random.default_rng(1)
    train = x[len(x) // 4 :]
    parts = max(1, min(parts, len(train) // 64))
    near = _nearest(train, train, min(k + 1, len(train)))[:, 1:]
    part = _balanced_parts(train, near, parts, rng)
    layers = _train(train, part, near, parts, hidden, rng)
    router = Router(layers, parts)
    held = x[: len(x) // 4]
    if not len(held):
        return router
    truth = _nearest(held, train, min(k, len(train)))
    order = np.argsort(-router.scores(held), axis=1)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(parts)[None], axis=1)
    needed = np.take_along_axis(rank, router.scores(train).argmax(axis=1)[truth], axis=1)
    found = [(needed <= p).mean() for p in range(parts)]
    return Router(layers, int(np.searchsorted(found, recall)) + 1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, router: Router | None, work_path: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query, as ``query_id, rank, vec_id, score``.

    Both tables have the columns of :func:`usable_vectors`.  ``score`` is the
    Euclidean distance in double precision; equal distances are ranked by the
    smaller id, and a query isn't its own neighbour.  Repeated ids are
    different vectors, but of those with a query's id none is a candidate.
    Queries that find fewer than ``k`` candidates look at all parts.
    """
    spark = vectors.sparkSession
    if router is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = vectors.count()
    parts = len(router.layers[1][1])
    blocks = total // (parts * ROWS_PER_BLOCK) + 1
    vectors.mapInArrow(_route(router, 1), "vec_id long, v array<double>, part int").write.parquet(f"{work_path}/index")
    index = spark.read.parquet(f"{work_path}/index")
    index = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(2 * blocks)).cast("int"))

    def search(queries: DataFrame, probes: int, name: str) -> DataFrame:
        routed = queries.mapInArrow(_route(router, probes), "vec_id long, v array<double>, part int")
        query_blocks = queries.count() // ROWS_PER_BLOCK + 1
        routed = routed.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
        routed = routed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(2 * blocks - 1))))
        points = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        pair = ["part", "query_block", "block"]  # bounds both sides of a task
        found = routed.groupBy(*pair).cogroup(points.groupBy(*pair)).applyInArrow(
            _compare(k), "query_id long, vec_id long, score double"
        )
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        best.write.parquet(f"{work_path}/{name}")
        return spark.read.parquet(f"{work_path}/{name}").select("query_id", "rank", "vec_id", "score")

    found = search(queries, router.probes, "found")
    full = found.groupBy("query_id").count().filter(F.col("count") >= k)
    short = queries.join(full.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti")
    if router.probes < parts and not short.isEmpty():
        again = search(short, parts, "found-everywhere")
        found = found.join(full, "query_id", "left_semi").unionByName(again)
    return found


def _nearest(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest points of each query, nearest first."""
    out = []
    for i in range(0, len(queries), 1024):
        distance = (points**2).sum(axis=1)[None] - 2 * queries[i : i + 1024] @ points.T
        some = np.argpartition(distance, k - 1, axis=1)[:, :k]
        out.append(np.take_along_axis(some, np.argsort(np.take_along_axis(distance, some, axis=1), axis=1), axis=1))
    return np.concatenate(out)


def _balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Split the neighbour graph into parts of nearly equal size with few links between them.

    Starting from the closest of random centres, vertices move to the part of
    most of their neighbours as long as it has room.
    """
    room = int(np.ceil(1.1 * len(x) / parts))
    centres = x[rng.choice(len(x), parts, replace=False)]
    for _ in range(10):
        part = (x @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
        centres = np.stack([x[part == p].mean(axis=0) if (part == p).any() else x[rng.integers(len(x))] for p in range(parts)])
    affinity = x @ centres.T - 0.5 * (centres**2).sum(axis=1)
    affinity = (affinity - affinity.mean()) / (affinity.std() + 1e-9)
    for _ in range(12):
        votes = np.zeros((len(x), parts), np.float32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].reshape(-1)), 1)
        wish = votes + 0.5 * affinity
        free, new = np.full(parts, room), np.empty(len(x), int)
        for i in np.argsort(-wish.max(axis=1)):
            new[i] = p = np.where(free > 0, wish[i], -np.inf).argmax()
            free[p] -= 1
        part = new
    return part


def _train(x: np.ndarray, part: np.ndarray, near: np.ndarray, parts: int, hidden: int, rng: np.random.Generator):
    """Cross-entropy against the parts of each vector and its neighbours, with Adam."""
    target = np.eye(parts, dtype=np.float32)[part]
    target = 0.5 * target + 0.5 * target[near].mean(axis=1) if near.shape[1] else target
    dim = x.shape[1]
    weights = [
        rng.normal(0, (2 / dim) ** 0.5, (dim, hidden)).astype(np.float32), np.zeros(hidden, np.float32),
        rng.normal(0, (1 / hidden) ** 0.5, (hidden, parts)).astype(np.float32), np.zeros(parts, np.float32),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(25):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 256):
            rows = order[i : i + 256]
            inner = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            scores = inner @ weights[2] + weights[3]
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ weights[2].T) * (inner > 0)
            step += 1
            for k, slope in enumerate([x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)]):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                weights[k] -= 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return (weights[0], weights[1]), (weights[2], weights[3])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _route(router: Router, probes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = router.scores(_matrix(batch.column("v")).astype(np.float32))
                best = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
                rows = batch.select(["vec_id", "v"]).take(pa.array(np.repeat(np.arange(len(batch)), best.shape[1])))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(best.reshape(-1).astype(np.int32))], ["vec_id", "v", "part"])

    return run


def _compare(k: int):
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(points):
            q, p = (_matrix(t.column("v").combine_chunks()) for t in (queries, points))
            q_ids, p_ids = (t.column("vec_id").to_numpy() for t in (queries, points))
            squares = (p**2).sum(axis=1)
            for i in range(0, len(q), 256):
                about = squares[None] - 2 * q[i : i + 256] @ p.T
                about[q_ids[i : i + 256, None] == p_ids[None]] = np.inf
                limit = np.partition(about, min(k, len(p)) - 1, axis=1)[:, min(k, len(p)) - 1]
                slack = 1e-9 * (squares.max() + (q[i : i + 256] ** 2).sum(axis=1))
                for j, row in enumerate(about):  # ties at the limit stay until ids decide
                    close = np.flatnonzero((row <= limit[j] + slack[j]) & np.isfinite(row))
                    distance = np.sqrt(((p[close] - q[i + j]) ** 2).sum(axis=1))
                    best = np.lexsort([p_ids[close], distance])[:k]
                    found.append((np.full(len(best), q_ids[i + j]), p_ids[close][best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns))))

    return run
