"""Whitening against NumPy's own eigenvalues, and the counts that number the components."""

from __future__ import annotations

import numpy as np
import pytest

from scorestream.llm import whitening


def _matrices() -> dict[str, np.ndarray]:
    random = np.random.default_rng(3)
    spread = random.normal(size=(200, 20)) * np.linspace(1, 4, 20)
    indefinite = random.normal(size=(20, 20))
    return {
        "covariance": spread.T @ spread / 200,
        "indefinite": indefinite + indefinite.T,
        "repeated eigenvalues": np.diag([5.0, 5, 5, 1, 1, 0, 0, 0, 0, 0]),
        "zero": np.zeros((9, 9)),
        "one": np.array([[2.0]]),
        "no diagonal": np.array([[0.0, 3.0], [3.0, 0.0]]),
    }


@pytest.mark.parametrize("name", _matrices())
def test_leading_eigenpairs(name):
    matrix = _matrices()[name]
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    exact = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, exact, atol=1e-12 * max(1, np.abs(exact).max()))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11)
    for shift in (-1.5, 0.3, 2.9, 4.7):
        assert whitening.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors_have_unit_covariance_despite_a_large_offset(spark):
    random = np.random.default_rng(5)
    rows = random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) + 1e7
    table = spark.createDataFrame([(i, row.tolist(), "kept") for i, row in enumerate(rows)], "id long, v array<double>, whitened string")
    table = table.repartition(5)
    model = whitening.fit_whitening(table, "v", 4)
    whitened = whitening.whiten(table, "v", model)
    assert whitened.columns == ["id", "v", "whitened"] and whitening.identity_error(whitened) < 1e-8
    exact = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    assert np.allclose(model.explained, exact[:4] / exact.sum(), rtol=1e-8)
    found = np.array([row.whitened for row in whitened.orderBy("id").collect()])
    assert np.allclose(found, model.apply(rows), atol=1e-12)


def test_odd_vectors(spark):
    schema = "v array<float>"
    nan, infinite = float("nan"), float("inf")
    rows = spark.createDataFrame([([1.0, 2.0],), (None,), ([nan, 1.0],), ([1.0, infinite],), ([None, 1.0],)], schema)
    usable = rows.where(whitening.is_finite_vector("v"))
    assert usable.count() == 1
    # One vector, or copies of one, vary in no direction.
    alone = whitening.fit_whitening(usable, "v")
    assert alone.n == 1 and len(alone.values) == 0
    assert whitening.whiten(usable, "v", alone).first().whitened == []
    assert whitening.fit_whitening(rows.limit(0), "v") is None
    assert whitening.identity_error(rows.limit(0), "v") is None
    with pytest.raises(Exception, match="same length"):
        whitening.fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], schema), "v")
