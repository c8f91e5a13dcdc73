"""Statistics and curve operators against brute-force NumPy versions on test-built rows."""

from __future__ import annotations

import numpy as np
import pytest

from blightcast.operators import stats


@pytest.fixture(scope="module")
def linear_rows():
    # Made-up data: 1,024 rows, 4 standard-normal features, integer weights,
    # intercept 0.1 and small noise.
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1024, 4))
    w = np.array([3.0, 0.0, 7.0, 1.0])
    y = x @ w + 0.1 + rng.normal(0, 0.01, 1024)
    return x, y, w


def _df(spark, x, y):
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, d double, y double")


def test_least_squares_recovers_weights(spark, linear_rows):
    x, y, w = linear_rows
    coef, b0 = stats.least_squares(_df(spark, x, y), ["a", "b", "c", "d"], "y")
    assert np.allclose(coef, w, atol=5e-3) and b0 == pytest.approx(0.1, abs=5e-3)


def test_least_squares_collinear_minimum_norm(spark, linear_rows):
    x, y, _ = linear_rows
    xc = np.column_stack([x[:, 0], x[:, 0], x[:, 2], x[:, 3]])
    coef, _ = stats.least_squares(_df(spark, xc, y), ["a", "b", "c", "d"], "y")
    assert coef[0] == pytest.approx(coef[1], abs=1e-6)


def _nipals(x, y, comps=2):
    x = (x - x.mean(0)) / x.std(0, ddof=1)
    y = (y - y.mean()) / y.std(ddof=1)
    W, P, q = [], [], []
    for _ in range(comps):
        w = x.T @ y
        w /= np.linalg.norm(w)
        t = x @ w
        p = x.T @ t / (t @ t)
        q.append(y @ t / (t @ t))
        x = x - np.outer(t, p)
        W.append(w)
        P.append(p)
    W, P = np.array(W).T, np.array(P).T
    return W @ np.linalg.inv(P.T @ W) @ np.array(q)


def test_pls_matches_row_level_nipals(spark, linear_rows):
    x, y, _ = linear_rows
    got = stats.pls1_coefficients(_df(spark, x, y), ["a", "b", "c", "d"], "y", 2)
    assert np.allclose(got, _nipals(x, y), atol=1e-8)


def test_correlation_matches_numpy(spark, linear_rows):
    x, y, _ = linear_rows
    out = {(r["var_a"], r["var_b"]): r for r in
           stats.pairwise_correlation(_df(spark, x, y), ["a", "c", "y"]).collect()}
    assert out[("a", "y")]["r"] == pytest.approx(np.corrcoef(x[:, 0], y)[0, 1], abs=1e-9)
    assert out[("c", "c")]["r"] == 1.0 and out[("a", "c")]["n"] == 1024


def test_correlation_null_on_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    out = {(r["var_a"], r["var_b"]): r for r in stats.pairwise_correlation(df, ["a", "b"]).collect()}
    assert out[("a", "b")]["r"] is None and out[("a", "b")]["n"] == 2
    assert out[("b", "b")]["r"] == 1.0


def _binned(v, bins):
    lo, hi = v.min(), v.max()
    if hi == lo:
        return np.zeros(len(v), dtype=int)
    return np.minimum(np.floor((v - lo) * bins / (hi - lo)).astype(int), bins - 1)


def test_binned_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    n = 400
    f1 = rng.normal(size=n)
    f2 = rng.uniform(size=n)
    t = f1 * 2 + rng.normal(0, 0.3, n)
    fold = rng.integers(0, 5, n)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(d)) for a, b, c, d in
                                zip(f1, f2, t, fold)], "f1 double, f2 double, t double, fold int")
    got = {r["feature"]: r["mi"] for r in
           stats.binned_mutual_information(df, ["f1", "f2"], "t", "fold", 5, 10).collect()}
    yb = _binned(t, 10)
    for name, v in (("f1", f1), ("f2", f2)):
        xb = _binned(v, 10)
        mis = []
        for f in range(5):
            keep = fold != f
            joint = np.zeros((10, 10))
            np.add.at(joint, (xb[keep], yb[keep]), 1)
            p = joint / joint.sum()
            px, py = p.sum(1, keepdims=True), p.sum(0, keepdims=True)
            nz = p > 0
            mis.append(float((p[nz] * np.log(p[nz] / (px @ py)[nz])).sum()))
        assert got[name] == pytest.approx(np.mean(mis), abs=1e-9)
    assert got["f1"] > got["f2"]
