"""Least squares, ridge, PCA and PCR fitted from merged moments, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.plans.linear import ols, pcr, ridge
from panelforge.plans.moments import grouped_moments, merge_all
from panelforge.plans.pca import fit_pca


def _frame(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 50.0, 0.01] + [0.0, 1000.0, 5.0]
    x[:, 2] += 0.001 * x[:, 0]
    y = 2.0 + x @ [1.5, -0.02, 300.0] + rng.normal(scale=0.5, size=n)
    period = rng.integers(2016, 2020, size=n)
    rows = [(int(p), *map(float, xi), float(yi)) for p, xi, yi in zip(period, x, y)]
    df = spark.createDataFrame(rows, "year int, a double, b double, c double, y double")
    return df, x, y, period


def test_merged_moments_equal_direct_moments(spark):
    df, x, y, period = _frame(spark)
    cols = ["a", "b", "c", "y"]
    per = grouped_moments(df, cols, by="year")
    merged = merge_all(list(per.values()), cols)
    data = np.column_stack([x, y])
    assert merged.n == len(data)
    assert np.allclose(merged.mean, data.mean(axis=0))
    assert np.allclose(merged.cov(), np.cov(data, rowvar=False))


def test_ols_matches_lstsq(spark):
    df, x, y, _ = _frame(spark)
    m = grouped_moments(df, ["a", "b", "c", "y"])[None]
    fit = ols(m, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.isclose(fit.intercept, beta[0], rtol=1e-8)
    assert np.allclose(fit.coef, beta[1:], rtol=1e-7)
    resid = y - design @ beta
    assert np.isclose(fit.rss, resid @ resid, rtol=1e-6)
    rows = fit.coefficient_table()
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * (resid @ resid) / (len(y) - 4))
    assert np.allclose([r["std_error"] for r in rows], se, rtol=1e-6)


def test_ols_marks_an_exact_linear_combination_as_aliased(spark):
    rows = [(float(i), float(2 * i + 1), float(3 * i + (i % 3))) for i in range(30)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    m = grouped_moments(df, ["a", "b", "y"])[None]
    fit = ols(m, "y", ["a", "b"])
    assert fit.aliased.tolist() == [False, True]
    assert fit.coefficient_table()[2]["estimate"] is None


def test_ridge_matches_closed_form(spark):
    df, x, y, _ = _frame(spark)
    m = grouped_moments(df, ["a", "b", "c", "y"])[None]
    fit = ridge(m, "y", ["a", "b", "c"], alpha=1.0)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    b = np.linalg.solve(z.T @ z + np.eye(3), z.T @ (y - y.mean()))
    assert np.allclose(fit.coef, b, rtol=1e-8)
    assert np.isclose(fit.intercept, y.mean())


def test_pca_and_pcr_match_svd(spark):
    df, x, y, _ = _frame(spark)
    m = grouped_moments(df, ["a", "b", "c", "y"])[None]
    pca = fit_pca(m, ["a", "b", "c"])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    _, s, vt = np.linalg.svd(z, full_matrices=False)
    assert np.allclose(pca.eigenvalues, s**2 / (len(z) - 1))
    for j in range(3):
        assert np.isclose(abs(pca.rotation[:, j] @ vt[j]), 1.0)
        assert pca.rotation[np.argmax(np.abs(pca.rotation[:, j])), j] > 0
    fit = pcr(m, "y", ["a", "b", "c"], 2)
    scores = z @ pca.rotation[:, :2]
    design = np.column_stack([np.ones(len(z)), scores])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(fit.fit.coef, beta[1:], rtol=1e-7)
    pred = fit.predictor()
    direct = pred.intercept + x @ np.array([pred.coefs[c] for c in ["a", "b", "c"]])
    assert np.allclose(direct, design @ beta, rtol=1e-8)


def test_pcr_rejects_the_target_among_inputs(spark):
    df, *_ = _frame(spark)
    m = grouped_moments(df, ["a", "b", "y"])[None]
    with pytest.raises(ValueError):
        pcr(m, "y", ["a", "y"], 1)
