import math

import numpy as np
import pytest

from sleighstream.llm import queries, whitening
from tests.conftest import folder


def table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, vector array<long>")


@pytest.mark.parametrize("rows, dimensions, levels", [(200, 6, 9), (40, 12, 400), (5, 8, 3), (30, 1, 9)])
def test_components_match_an_eigenvalue_decomposition(spark, rows, dimensions, levels):
    rng = np.random.default_rng(rows)
    vectors = rng.integers(-levels, levels, (rows, dimensions)) * np.arange(1, dimensions + 1) + 10_000
    distinct = np.unique(vectors, axis=0)
    model = whitening.fit(table(spark, [*vectors.tolist(), None, vectors[0].tolist()]), components=4)
    covariance = np.cov(distinct.T.reshape(dimensions, -1), bias=True).reshape(dimensions, dimensions)
    values, directions = np.linalg.eigh(covariance)
    kept = min(4, dimensions, len(distinct) - 1)
    assert model.n == len(distinct) and len(model.variances) == kept
    np.testing.assert_allclose(model.variances, values[::-1][:kept], rtol=1e-11)
    np.testing.assert_allclose(np.abs((model.components * directions[:, ::-1][:, :kept]).sum(0)), 1, rtol=1e-10)
    assert math.isclose(model.total_variance, values.sum(), rel_tol=1e-11) and model.identity_error < 1e-9


def test_equal_deviations_are_all_found(spark):
    """Four directions of the same variance, which one starting vector alone can't tell apart."""
    vectors = [[s * (i == j) for j in range(4)] for i in range(4) for s in (-8, 8)]
    model = whitening.fit(table(spark, vectors), components=4)
    np.testing.assert_allclose(model.variances, [16] * 4)
    np.testing.assert_allclose(model.components.T @ model.components, np.eye(4), atol=1e-12)


def test_bidiagonal_matrix_reproduces_the_table():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((50, 7)) * [100, 1, 1, 1, 1, 1e-3, 0]
    right, matrix = whitening.bidiagonalise(lambda v, w: ((x @ v) @ (x @ v), (x @ w).T @ (x @ v), x.T @ (x @ v)), 7, 7)
    np.testing.assert_allclose(right.T @ right, np.eye(7), atol=1e-12)
    np.testing.assert_allclose(matrix, np.triu(matrix) - np.triu(matrix, 2))
    np.testing.assert_allclose(matrix.T @ matrix, right.T @ x.T @ x @ right, atol=1e-8)


def test_tables_without_deviations_have_no_components(spark):
    for vectors in ([], [None], [[]], [[3, 4]] * 3):
        rows = table(spark, vectors)
        model = whitening.fit(rows)
        assert len(model.variances) == 0 and whitening.whiten(rows, model, "id").count() == 0


def test_shorter_vectors_are_padded_and_deviations_exact(spark):
    rows = table(spark, [[2**31, 5], [7], [2**31, 5], [], None, [-3, 1, 2]])
    model = whitening.fit(rows)
    found = {r["id"]: r["deviation"] for r in whitening.whiten(rows, model, "id").where("component = 1").collect()}
    padded = {0: [2**31, 5, 0], 1: [7, 0, 0], 2: [2**31, 5, 0], 3: [0, 0, 0], 5: [-3, 1, 2]}
    sums = [2**31 + 4, 6, 2]
    exact = {i: sum((4 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in padded.items()}
    assert found == {i: d if d < 2**63 else None for i, d in exact.items()}
    assert None in found.values()


def test_embeddings_become_white(spark):
    rows = queries.table(spark, folder("sf0.001"), "embeddings").collect()
    vectors = np.floor(256 * np.array([r["embedding"] for r in rows], float))
    distinct = np.unique(vectors, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = queries.whitened_vectors(spark, folder("sf0.001")).toPandas()
    assert len(found) == 4 * len(rows) and (found["n"] == len(distinct)).all() and found["identity_error"].max() < 1e-10
    white = (vectors - distinct.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    order = {r["vec_id"]: i for i, r in enumerate(rows)}
    for component, own in found.groupby("component"):
        expected = white[own["vec_id"].map(order), component - 1]
        np.testing.assert_allclose(np.abs(own["whitened"]), np.abs(expected), atol=1e-8)
        np.testing.assert_allclose(own["explained"], values[-component] / values.sum())
