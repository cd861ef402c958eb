"""Whitening against a direct eigenvalue solver, on vectors made up for these tests."""

import numpy as np
import pytest

from tessera.llm import whitening as wh
from tessera.sources.tables import Workspace

SCHEMA = "vec_id bigint, x array<bigint>, n string"


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_components_of_random_covariances(size):
    rng = np.random.default_rng(size)
    matrix = np.cov(rng.standard_normal((3 * size + 2, size)).T * rng.uniform(0.01, 50, (size, 1))).reshape(size, size)
    values, vectors = wh.spectral_components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-13 * values[0])
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)


@pytest.mark.parametrize(
    "matrix",
    [
        np.zeros((4, 4)),
        np.eye(5),
        np.ones((6, 6)),
        np.diag([3.0, 1, 2, 2, 0]),
        np.array([[1, 0, 0.5], [0, 1, 0], [0.5, 0, 1]]),
        np.diag([1.0, 1 + 1e-9, 1e-12]),
    ],
)
def test_components_of_matrices_with_equal_or_no_eigenvalues(matrix):
    values, vectors = wh.spectral_components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-14)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))
    values = np.array([5, 1e-6, -1e-9, -3, 2, -1e3])
    factor = wh.polar_factor(basis * values @ basis.T)
    assert np.allclose(factor, basis * np.sign(values) @ basis.T, atol=1e-6)


def test_whitened_vectors_equal_the_direct_solution(spark):
    rng = np.random.default_rng(4)
    distinct = rng.multivariate_normal(np.zeros(5), np.diag([900, 400, 90, 30, 4.0]), 300).round().astype(int) + 1_000_000
    distinct = np.unique(distinct, axis=0)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(distinct)]
    rows += [(900 + i, distinct[0].tolist(), None) for i in range(400)]
    rows += [(None, distinct[1].tolist(), None), (2000, None, None), (2001, [1, None, 3, 4, 5], None), (2002, [], None), (2003, [7, 8], None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = wh.fit_whitening(vectors, "x", Workspace(spark), components=3)
    assert model.n == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist()
    assert model.identity_error < 1e-9
    centred = distinct - distinct.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(distinct))
    expected = centred @ basis[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    found = wh.whiten(vectors, "x", model).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.vec_id is not None and row.vec_id >= 2000:
            assert row.whitened is None
            continue
        number = 1 if row.vec_id is None else row.vec_id if row.vec_id < 900 else 0
        assert np.allclose(np.abs(row.whitened), np.abs(expected[number]), atol=1e-8)


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, [4, 5], None), (2, [4, 5], None)], [(1, None, None)]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        model = wh.fit_whitening(vectors, "x", Workspace(spark))
        assert len(model.explained) == 0 and model.identity_error == 0
        assert wh.whiten(vectors, "x", model).filter("size(whitened) > 0").count() == 0
