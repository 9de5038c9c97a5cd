"""Whitening against NumPy's eigenvectors of the whole covariance matrix."""

import numpy as np

from fleetwatch.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string"


def test_leading_eigenpairs_of_known_matrices():
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.standard_normal((80, 80)))[0]
    for values in (np.linspace(9, 1, 80), np.r_[5, 5, 5, 4.999, np.full(76, 4.9)], np.r_[3, 2, np.zeros(78)]):
        a = (axes * values) @ axes.T
        found, vectors = whitening.leading(lambda b: a @ b, 80, 4)
        assert np.allclose(found, values[:4], rtol=1e-13, atol=1e-13)
        assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * values[0]
        assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)


def test_whitened_vectors_equal_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((400, 20)) * np.linspace(2, 0.5, 20) + 3).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(data)]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(300)] + [rows[7]] * 2
    bad = [(2000, None, ""), (2001, [None] + rows[0][1][1:], ""), (2002, [float("nan")] * 20, ""), (2003, [float("-inf")] + rows[0][1][1:], "")]
    short = (3000, rows[0][1][:5], "short")
    got = whitening.whiten(spark.createDataFrame(rows + bad + [short], VECTORS).repartition(6)).toPandas()

    used = {i: np.floor(256 * np.array(v + [0.0] * (20 - len(v)))).astype(int) for i, v, _ in rows + [short]}
    fit = np.unique(np.array(list(used.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    value, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * (len(rows) + 1) and set(got.vec_id) == set(used) and (got.n == n).all()
    for k in range(1, 5):
        part = got[got.component == k]
        x = np.array([used[i] for i in part.vec_id])
        want = (x - total / n) @ axes[:, -k] / np.sqrt(value[-k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-10
        assert np.allclose(part.explained, value[-k] / value.sum(), rtol=1e-12)
        assert (part.deviation == ((n * x - total) ** 2).sum(1)).all()
    assert got.identity_error.max() < 1e-12 and got.identity_error.nunique() == 1


def test_vectors_without_variance_or_of_few_dimensions(spark):
    def found(vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], VECTORS)).collect()

    assert found([None]) == [] and found([[]]) == [] and found([[1.0, 2.0]] * 3) == []
    line = found([[0.0, 0.0], [1.0, 1.0], [1.0, 1.0]])
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"]) for r in line] == [(i, 1, 2, 2 * 256 ** 2) for i in range(3)]
    assert np.allclose(np.abs([r["whitened"] for r in line]), 1) and np.isclose(line[0]["explained"], 1)


def test_deviations_beyond_a_long():
    x = np.array([[2 ** 40, 0], [3, 1]])
    assert whitening.deviations(x, 2, [2 ** 40 + 3, 1]) == [None, None]
    assert whitening.deviations(x[1:], 1, [0, 2 ** 31]) == [9 + (2 ** 31 - 1) ** 2]
