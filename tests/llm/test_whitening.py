import numpy as np

from courtside.llm.eigenpairs import leading_eigenpairs
from courtside.llm.whitening import finite_vectors, fit, whitened


def test_eigenpairs_equal_dense_solver():
    draw = np.random.default_rng(2)
    for size in (1, 5, 40, 200):
        matrix = draw.standard_normal((size, size))
        matrix = matrix @ matrix.T
        values, vectors = leading_eigenpairs(lambda q: matrix @ q, size, 6)
        dense = np.linalg.eigh(matrix)
        assert np.allclose(values, dense[0][::-1][:6], rtol=1e-12)
        assert np.allclose(np.abs((vectors * dense[1][:, ::-1][:, :6]).sum(axis=0)), 1, atol=1e-12)


def test_equal_and_zero_eigenvalues():
    matrix = np.diag([5.0] * 4 + [1.0] * 2 + [0.0] * 6)
    values, vectors = leading_eigenpairs(lambda q: matrix @ q, 12, 8)
    assert np.allclose(values, [5, 5, 5, 5, 1, 1, 0, 0], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((500, 12)) @ draw.standard_normal((12, 12)) + 1e6
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, vectors[0].tolist())]
    good = finite_vectors(spark.createDataFrame(rows, "id long, vector array<double>"))
    found = fit(good, 5)
    assert found.n == 501 and found.identity_error < 1e-9
    got = {r.id: r.whitened for r in whitened(good, found).collect()}
    assert set(got) == {*range(500), None} and got[None] == got[0]
    every = np.vstack([vectors, vectors[:1]])
    dense = np.linalg.eigh(np.cov(every.T, bias=True))
    plain = (every - every.mean(axis=0)) @ dense[1][:, ::-1][:, :5] / np.sqrt(dense[0][::-1][:5])
    assert np.allclose(np.abs(plain[:500]), np.abs([got[i] for i in range(500)]), atol=1e-7)


def test_vectors_without_variance(spark):
    rows = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, vector array<double>")
    assert [r.whitened for r in whitened(rows, fit(rows)).collect()] == [[], []]
    none = finite_vectors(rows.filter("id > 5"))
    assert whitened(none, fit(none)).count() == 0
