"""Whitening against a dense eigendecomposition of the covariance."""

import numpy as np

from pricelens.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string")


def _check(spark, rows, kept):
    table = whitening.grid_vectors(_frame(spark, rows))
    fit = whitening.fit_whitening(table)
    usable = {i: v for i, v, _ in rows if v and all(e is not None and np.isfinite(e) for e in v)}
    whole = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) + 1_000_000 for i, v in usable.items()}
    distinct = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov((distinct - 1_000_000).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert fit.n == n and fit.components.shape[1] == kept and fit.identity_error < 1e-8
    assert np.allclose(fit.deviations**2, values[:kept], rtol=1e-9)
    assert np.isclose(fit.total_variance, np.trace(covariance), rtol=1e-9)
    got = {r["vec_id"]: r for r in whitening.whiten(table, fit).collect()}
    assert set(got) == set(whole)
    for i, x in whole.items():
        assert got[i]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
    return fit, vectors, got, whole, values, sums / n


def test_components_match_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(3, 0.3, 20)) @ np.linalg.qr(rng.normal(size=(20, 20)))[0]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), None) for i in range(200)]
    rows += [(2000, None, ""), (2001, [None] * 20, ""), (2002, [float("nan")] * 20, ""), (2003, [float("inf")] * 20, "")]
    fit, vectors, got, whole, values, mean = _check(spark, rows, 16)
    for c in range(16):
        sign = np.sign(fit.components[:, c] @ vectors[:, c])
        assert np.allclose(sign * fit.components[:, c], vectors[:, c], atol=1e-9)
        want = (whole[7] - mean) @ vectors[:, c] / np.sqrt(values[c])
        assert np.isclose(sign * got[7]["whitened"][c], want, atol=1e-8)


def test_constant_and_tied_directions(spark):
    corners = [(i, [float(i & 1), float(i >> 1 & 1), 5.0, float(i >> 2)], "") for i in range(8)]
    _check(spark, corners, 3)
    assert whitening.fit_whitening(whitening.grid_vectors(_frame(spark, [(1, [1.0, 2.0], "")]))).components.shape[1] == 0
    assert whitening.fit_whitening(whitening.grid_vectors(_frame(spark, [(1, None, "")]))) is None
