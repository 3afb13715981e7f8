"""Whitening against a dense eigenvalue decomposition.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bistroflow.llm.whitening import fit_whitening, leading_eigenpairs, usable_vectors, whitened

SCHEMA = "v long, embedding array<double>, whitened string"


@pytest.mark.parametrize("dimension, wanted, decay", [(1, 4, 0), (6, 32, 0), (80, 32, 0), (300, 8, 0.05), (300, 8, 0)])
def test_eigenpairs_reach_double_precision(dimension, wanted, decay):
    x = np.random.default_rng(dimension).standard_normal((2 * dimension, dimension)) * np.exp(-decay * np.arange(dimension))
    matrix = x.T @ x / len(x)
    values, axes = leading_eigenpairs(lambda u: matrix @ u, dimension, wanted)
    exact = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(values, exact, rtol=0, atol=1e-13 * exact[0])
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() < 1e-13 * exact[0]


def vectors(spark, x, extra=()):
    rows = [(i, list(map(float, v)), "own") for i, v in enumerate(x)] + [(None, v, None) for v in extra]
    return usable_vectors(spark.createDataFrame(rows, SCHEMA))


def test_whitened_vectors_far_from_the_origin(spark, scratch):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) + 1e6
    x[100:160] = x[0]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    table = vectors(spark, x, odd)
    model = fit_whitening(table, scratch + "/w", components=5)
    got = table.select("v", whitened(F.col("embedding"), model).alias("w")).orderBy("v").collect()
    assert [r["v"] for r in got] == list(range(400)) and model.count == 400
    white = np.array([r["w"] for r in got])
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    true = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(white * np.sign((white * true).sum(axis=0)), true, atol=1e-6)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-9 and model.identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark, scratch):
    x = np.outer(np.arange(20.0), [1, 2, 3]) + [0, 0, 7]
    assert len(fit_whitening(vectors(spark, x), scratch + "/line").eigenvalues) == 1
    assert len(fit_whitening(vectors(spark, np.ones((5, 3))), scratch + "/point").eigenvalues) == 0


def test_no_vectors_and_mixed_lengths(spark, scratch):
    assert fit_whitening(vectors(spark, [], [None]), scratch + "/none") is None
    with pytest.raises(ValueError, match="different lengths"):
        fit_whitening(vectors(spark, [[1.0, 2.0], [1.0]]), scratch + "/mixed")
