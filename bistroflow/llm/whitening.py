"""Whitening of embeddings along their principal components.

The covariance matrix is never built.  Its leading eigenvectors come from a
Jacobi-Davidson iteration that only needs products with the matrix, and a product
is one distributed pass over the centred vectors.  All eigenvectors still sought
are corrected together, so one pass serves all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Product = Callable[[np.ndarray], np.ndarray]

#: Residuals up to this many rounding errors of the largest eigenvalue count as double precision.
#: Long sums round more: their errors grow with the root of the number of blocks added up.
ROUNDING_ERRORS = 64
ROWS_PER_ERROR = 1000
INNER_STEPS = 6


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learned.

    ``components`` has an eigenvector in each column and ``eigenvalues`` their
    variances, falling.  ``explained`` is each one's share of the whole variance.
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    count: int
    sums: np.ndarray
    centre: tuple[np.ndarray, np.ndarray]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.centre) @ (self.components / np.sqrt(self.eigenvalues))


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has only finite entries."""
    return vectors.filter(
        F.col(vector_column).isNotNull()
        & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    )


def fit_whitening(vectors: DataFrame, work_path: str, components: int = 32, vector_column: str = "embedding") -> Whitening | None:
    """Fit on all rows of ``vectors``, which come from :func:`usable_vectors`; None without any.

    Fewer than ``components`` come back if the vectors don't vary in so many
    directions; none if all are equal.  Vectors of different lengths have no
    covariance and raise a ValueError.  ``work_path`` is a fresh folder that holds
    a copy of the vectors.
    """
    spark = vectors.sparkSession
    vectors.select(F.col(vector_column).cast("array<double>").alias("v")).write.parquet(f"{work_path}/vectors")
    rows = spark.read.parquet(f"{work_path}/vectors")
    found = rows.agg(F.count("*"), F.min(F.size("v")), F.max(F.size("v"))).first()
    count, dimension, longest = found
    if not count:
        return None
    if dimension != longest:
        raise ValueError(f"vectors have different lengths, from {dimension} to {longest}")

    sums = _sum_over(rows, dimension, 1, lambda x: x.sum(axis=0)[:, None])[:, 0]
    # The mean is held in two parts: what rounding took from the first is the mean of what is left.
    centre = (sums / count, np.zeros(dimension))
    spread = _sum_over(rows, dimension, 2, lambda x: np.stack([(c := _centred(x, centre)).sum(axis=0), (c * c).sum(axis=0)], axis=1))
    centre = (centre[0], spread[:, 0] / count)
    variance = float((spread[:, 1] / count - centre[1] ** 2).sum())

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, centre)
            return centred.T @ (centred @ directions)

        return _sum_over(rows, dimension, directions.shape[1], part) / count

    rounding = max(ROUNDING_ERRORS, (count / ROWS_PER_ERROR) ** 0.5) * np.finfo(float).eps
    values, axes = np.zeros(0), np.zeros((dimension, 0))
    if variance > 0:
        values, axes = leading_eigenpairs(product, dimension, components, rounding)
    varying = values > rounding * variance
    model = Whitening(count, sums, centre, axes[:, varying], values[varying], values[varying] / (variance or 1))
    k = len(model.eigenvalues)
    if not k:
        return model

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.hstack([white.T @ white, white.sum(axis=0)[:, None]])

    moment = _sum_over(rows, k, k + 1, moments) / count
    error = np.abs(moment[:, :k] - np.outer(moment[:, k], moment[:, k]) - np.eye(k)).max()
    return Whitening(count, sums, centre, model.components, model.eigenvalues, model.explained, float(error))


def whitened(vector: Column, model: Whitening) -> Column:
    """Each vector's coordinates along the components, with mean 0 and variance 1 over the fitted vectors."""

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        white = model.apply(_matrix(vectors))
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))

    return whiten(vector.cast("array<double>"))


def leading_eigenpairs(
    product: Product, dimension: int, wanted: int, rounding: float = ROUNDING_ERRORS * np.finfo(float).eps
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix with the columns it gets.  Pairs are locked
    from the largest on, once their residual is at most ``rounding`` times the
    largest eigenvalue.
    """
    wanted = min(wanted, dimension)
    start = np.random.default_rng(1).standard_normal((dimension, wanted))
    space = np.linalg.qr(start)[0]
    images = product(space)
    locked, values = np.zeros((dimension, 0)), np.zeros(0)
    while True:
        small = space.T @ images
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        residuals = _without(images - space * theta, locked)
        done = np.linalg.norm(residuals, axis=0) <= rounding * max([*np.abs(theta), *values])
        done |= locked.shape[1] + space.shape[1] == dimension  # nothing is left to search
        n = min(int(np.argmin(done)) if not done.all() else len(done), wanted - len(values))
        locked, values = np.hstack([locked, space[:, :n]]), np.append(values, theta[:n])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, images, theta, residuals = space[:, n:], images[:, n:], theta[n:], residuals[:, n:]

        sought = min(wanted - len(values), len(theta))
        if space.shape[1] > 3 * wanted:  # restart from the best directions so far
            space, images = space[:, : 2 * sought], images[:, : 2 * sought]
        near = np.hstack([locked, space[:, :sought]])
        fresh = _corrections(product, theta[:sought], residuals[:, :sought], near)
        fresh = _new_directions(fresh, np.hstack([locked, space]))
        space, images = np.hstack([space, fresh]), np.hstack([images, product(fresh)])


def _without(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return x - basis @ (basis.T @ x)


def _new_directions(found: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to ``basis``; a random direction if it adds nothing."""
    size = min(found.shape[1], basis.shape[0] - basis.shape[1])
    noise = np.random.default_rng(basis.shape[1]).standard_normal(found.shape)
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for x in (found, found + noise * 1e-3):
        left, strength, _ = np.linalg.svd(_without(_without(x, basis), basis), full_matrices=False)
        if (strength[:size] > 1e-8).all():
            break
    return np.linalg.qr(_without(left[:, :size], basis))[0]


def _corrections(product: Product, theta: np.ndarray, residuals: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Solve ``(A - theta) t = -residual`` outside the space ``near`` for all pairs at once, by MINRES.

    A few steps are enough: the solutions only widen the search space.
    """
    def multiply(x: np.ndarray) -> np.ndarray:
        return _without(product(x) - x * theta, near)

    tiny = np.finfo(float).tiny
    v = _without(-residuals, near)
    beta = np.linalg.norm(v, axis=0)
    first, v = beta, v / np.maximum(beta, tiny)
    before, solution = np.zeros_like(v), np.zeros_like(v)
    d, d_before = np.zeros_like(v), np.zeros_like(v)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    left, beta = beta.copy(), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        w = multiply(v) - before * beta
        alpha = (v * w).sum(axis=0)
        w -= v * alpha
        following = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix, after the rotations so far.
        far, near_by = sin_before * beta, cos_before * beta
        upper, diagonal = cos * near_by + sin * alpha, cos * alpha - sin * near_by
        length = np.maximum(np.hypot(diagonal, following), tiny)
        cos_before, sin_before = cos, sin
        cos, sin = diagonal / length, following / length
        d, d_before = (v - d * upper - d_before * far) / length, d
        solution += d * (cos * left)
        left = -sin * left
        before, v, beta = v, w / np.maximum(following, tiny), following
        if (np.abs(left) <= 0.01 * first).all():
            break
    return np.where(np.isfinite(solution), solution, 0)


def _centred(x: np.ndarray, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return x - centre[0] - centre[1]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sum_over(rows: DataFrame, height: int, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of blocks of vectors.

    Each task adds up its own blocks; the sums of tasks are added by matrix row.
    """
    names = [f"c{k}" for k in range(width)]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width))
        for batch in batches:
            if len(batch):
                total += part(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(height, dtype=np.int32)), *map(pa.array, total.T.copy())], ["row", *names])

    schema = ", ".join(["row int", *(f"{c} double" for c in names)])
    summed = rows.mapInArrow(add, schema).groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    return summed.orderBy("row").toPandas()[names].to_numpy()
