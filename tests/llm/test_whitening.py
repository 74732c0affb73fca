"""Whitening against numpy's own eigenvectors. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from gridimpact.llm.eigen import leading_components
from gridimpact.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n long"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("values", [np.arange(1.0, 13), [5, 5, 5, 5, 1, 1, 0, 0], [1e9, 1, 1e-3, 1e-6], [7.0], [0.0, 0.0], [3.0, 3.0 + 1e-9, 3.0 - 1e-9, 2.0]])
def test_leading_components_solve_the_matrix(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = leading_components(matrix, 5)
    k = min(5, len(values))
    assert np.allclose(found, np.sort(values)[::-1][:k], rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * max(values) * len(values) + 1e-300


def test_whitened_values_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 12)) * np.linspace(0.05, 1, 12) + 3).astype(np.float32)
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5, [3e38] * 12]
    rows = whiten(_frame(spark, [*vectors.tolist(), *odd])).orderBy("vec_id", "component").collect()
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / 500
    values, axes = (a[..., ::-1][..., :8] for a in np.linalg.eigh(covariance))
    expected, found = centred @ axes / np.sqrt(values), np.array([r.whitened for r in rows]).reshape(500, 8)
    assert np.allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-8)
    assert [r.deviation for r in rows[::8]] == [sum((500 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert np.allclose([r.explained for r in rows[:8]], values / np.trace(covariance), rtol=1e-9)
    assert {(r.n, r.identity_error < 1e-9) for r in rows} == {(500, True)} and [r.component for r in rows[:8]] == list(range(1, 9))


def test_few_or_equal_vectors_have_fewer_components(spark):
    assert whiten(_frame(spark, [])).count() == whiten(_frame(spark, [[1.0, 2.0]] * 3)).count() == whiten(_frame(spark, [None])).count() == 0
    two = whiten(_frame(spark, [[1.0, 2.0, 0.0], [2.0, 4.0, 0.0]])).collect()
    assert sorted(round(r.whitened, 9) for r in two) == [-1, 1] and {r.component for r in two} == {1}
