"""Model jobs on real tables against direct NumPy fits of the same rows.

The current panel is rebuilt in pandas (NaN as gap, latest delivered copy per
observation), and every fold is refitted from scratch with NumPy.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from panelforge import schema as S
from panelforge.jobs import backtests, regression


@pytest.fixture(scope="module")
def rows(data_dir):
    raw = pd.read_parquet(os.path.join(data_dir, "sf0.01", "adoption_panel.parquet"))
    raw = raw.sort_values(["index_id", "delivered_at"]).drop_duplicates("index_id", keep="last")
    return raw.dropna(subset=[S.TARGET, *S.FEATURES]).reset_index(drop=True)


def _pcr_predict(train: pd.DataFrame, test: pd.DataFrame, k: int, y: np.ndarray) -> np.ndarray:
    x = train[S.FEATURES].to_numpy(float)
    mu, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mu) / sd
    vals, vecs = np.linalg.eigh(np.corrcoef(z, rowvar=False))
    vecs = vecs[:, np.argsort(-vals)][:, :k]
    design = np.column_stack([np.ones(len(z)), z @ vecs])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    zt = (test[S.FEATURES].to_numpy(float) - mu) / sd
    return np.column_stack([np.ones(len(zt)), zt @ vecs]) @ beta


def test_ols_coefficients_match_lstsq(spark, data_dir, rows):
    got = {r["term"]: r for r in regression.ols_coefficients(spark, os.path.join(data_dir, "sf0.01")).collect()}
    x = np.column_stack([np.ones(len(rows)), rows[S.FEATURES].to_numpy(float)])
    y = rows[S.TARGET].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose([got[t]["estimate"] for t in ["intercept", *S.FEATURES]], beta, rtol=1e-6, atol=1e-9)


def test_expanding_pcr_backtest_matches_direct_refits(spark, data_dir, rows):
    got = {r["predicted_year"]: r for r in backtests.backtest_expanding_pcr(spark, os.path.join(data_dir, "sf0.01")).collect()}
    years = sorted(rows[S.PERIOD].unique())
    expected_years = [t for t in years if 2017 <= t <= 2022 and any(y < t for y in years)]
    assert sorted(got) == expected_years
    for t in expected_years:
        train, test = rows[rows[S.PERIOD] < t], rows[rows[S.PERIOD] == t]
        pred = _pcr_predict(train, test, 3, train[S.TARGET].to_numpy(float))
        rmse = np.sqrt(np.mean((test[S.TARGET].to_numpy(float) - pred) ** 2))
        assert got[t]["rmse"] == pytest.approx(rmse, rel=1e-6)
        assert got[t]["n_train"] == len(train) and got[t]["n_test"] == len(test)


def test_ridge_backtest_matches_direct_refits(spark, data_dir, rows):
    got = {r["test_year"]: r for r in backtests.backtest_ridge(spark, os.path.join(data_dir, "sf0.01")).collect()}
    years = sorted(rows[S.PERIOD].unique())
    for i, t in enumerate(years):
        if i < 3:
            continue
        train, test = rows[rows[S.PERIOD].isin(years[i - 3: i])], rows[rows[S.PERIOD] == t]
        x = train[S.FEATURES].to_numpy(float)
        mu, sd = x.mean(axis=0), x.std(axis=0)
        z = (x - mu) / sd
        ly = np.log1p(train[S.TARGET].to_numpy(float))
        b = np.linalg.solve(z.T @ z + np.eye(len(S.FEATURES)), z.T @ (ly - ly.mean()))
        pred = np.expm1(ly.mean() + ((test[S.FEATURES].to_numpy(float) - mu) / sd) @ b)
        err = test[S.TARGET].to_numpy(float) - pred
        assert got[t]["rmse"] == pytest.approx(np.sqrt(np.mean(err**2)), rel=1e-6)
        assert got[t]["mae"] == pytest.approx(np.mean(np.abs(err)), rel=1e-6)
        assert got[t]["intercept"] == pytest.approx(ly.mean(), rel=1e-9)
        assert [got[t][f"coef_{c}"] for c in S.FEATURES] == pytest.approx(list(b), rel=1e-6)


def test_holdout_pcr_matches_direct_fit(spark, data_dir, rows):
    got = {(r["train_year"], r["test_year"]): r for r in backtests.holdout_pcr(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for tr, te in [(2016, 2017), (2022, 2023)]:
        train, test = rows[rows[S.PERIOD] == tr], rows[rows[S.PERIOD] == te]
        if len(train) < 3 or len(test) == 0:
            continue
        pred = _pcr_predict(train, test, 2, train[S.TARGET].to_numpy(float))
        actual = test[S.TARGET].to_numpy(float)
        assert got[(tr, te)]["rmse"] == pytest.approx(np.sqrt(np.mean((actual - pred) ** 2)), rel=1e-6)
        base = np.sqrt(np.mean((actual - train[S.TARGET].mean()) ** 2))
        assert got[(tr, te)]["baseline_rmse"] == pytest.approx(base, rel=1e-9)
