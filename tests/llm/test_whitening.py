"""Eigenpairs against numpy, and whitened vectors against their definition."""

import numpy as np
import pytest

from ridelake.llm.whitening import leading_eigenpairs, whitened_components


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (6, 2), (40, 40)])
def test_leading_eigenpairs(size, rank):
    half = np.random.default_rng(size).standard_normal((size, rank))
    matrix = half @ half.T
    values, vectors = leading_eigenpairs(matrix, 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], atol=1e-12 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * values[0])


def test_equal_eigenvalues_get_separate_vectors():
    values, vectors = leading_eigenpairs(np.diag([3.0] * 4 + [1.0] * 20), 6)
    assert np.allclose(values, [3] * 4 + [1] * 2) and np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-12)


def test_whitened_vectors_far_from_zero(spark):
    data = np.random.default_rng(2).standard_normal((300, 5)) * [9, 4, 2, 1, 0] + 1e6
    rows = [(i, "x", v.tolist()) for i, v in enumerate(data)]
    # odd rows, none of which can be used
    rows += [(900, "x", None), (901, "x", []), (902, None, [1.0] * 3), (903, "x", [1.0, None, 1.0, 1.0, 1.0]), (904, "x", [float("nan")] * 5)]
    found, model = whitened_components(spark.createDataFrame(rows, "vec_id long, whitened_by string, v array<double>"), "v", 8)
    found = found.toPandas()
    assert len(found) == 300 * 4 and model.count == 300  # one direction has no variance
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(wide.T, bias=True), np.eye(4), atol=1e-9)
    assert found.identity_error.max() < 1e-9
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    assert np.allclose(np.abs(wide[:, 0]), np.abs(centred @ vectors[:, -1]) / values[-1] ** 0.5, atol=1e-6)
    assert np.allclose(found.groupby("component").explained.first(), values[:0:-1] / values.sum(), rtol=1e-9)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whitened_components(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v")[0].count() == 0
