"""Whitening against numpy's own decomposition of the same vectors; all vectors are made up."""

import numpy as np
import pytest

from adfunnel.llm import whitening

SCHEMA = "id long, v array<float>, component int, n int"


def test_matches_a_direct_decomposition(spark):
    dice = np.random.default_rng(1)
    vectors = dice.normal(size=(300, 8)) * [9, 5, 5, 3, 1, 1, 0.5, 0.1] + 1000
    vectors = [*np.repeat(vectors[:1], 50, axis=0), *vectors]
    odd = [None, [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")]]
    rows = [(i, v if v is None or isinstance(v, list) else v.tolist(), 0, 0) for i, v in enumerate([*vectors, *odd])]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), "id", "v").toPandas().sort_values(["id", "component"])
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    result = got.whitened.to_numpy().reshape(-1, 4)
    assert len(result) == len(vectors)
    assert np.allclose(np.abs(result), np.abs(want), atol=1e-7)
    assert got.deviation.iloc[::4].astype(int).tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert np.allclose(got.explained.iloc[:4], values[::-1][:4] / values.sum())
    assert got.identity_error.max() < 1e-9 and set(got.n) == {n}


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1], [3, 3, 0, 0, 0], [1e9, 4, 4, 2, 1], [0, 0, 0, 0, 0]])
def test_close_and_equal_eigenvalues_give_separate_vectors(values):
    basis, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))
    matrix = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.leading((matrix + matrix.T) / 2, 4)
    size = max(max(values), 1)
    assert np.allclose(found, values[:4], atol=1e-14 * size * 8)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * size * 8)


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), "id", "v").count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(3)] + [(9, None, 0, 0)], SCHEMA)
    assert whitening.whiten(same, "id", "v").count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0][: 1 + i % 2], 0, 0) for i in range(4)], SCHEMA)
    assert {r.component for r in whitening.whiten(line, "id", "v").collect()} == {1, 2}


def test_deviations_stay_exact_beyond_64_bits():
    x, sums = np.array([[2**40, -3]]), np.array([5, 7])
    assert whitening.deviations(x, 10**6, sums) == [(10**6 * 2**40 - 5) ** 2 + (3 * 10**6 + 7) ** 2]
