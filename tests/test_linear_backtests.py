"""Linear backtests and residual checks against NumPy and statistical tables of the same rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from panelforge import schema as S
from panelforge.jobs import backtests, features, regression
from test_model_jobs import _pcr_predict


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def panel(tables):
    raw = pd.read_parquet(os.path.join(tables, "adoption_panel.parquet"))
    return raw.sort_values([S.ROW_ID, S.STAMP]).drop_duplicates(S.ROW_ID, keep="last").reset_index(drop=True)


@pytest.fixture(scope="module")
def rows(panel):
    return panel.dropna(subset=[S.TARGET, *S.FEATURES]).reset_index(drop=True)


def design(rows, *more):
    return np.column_stack([np.ones(len(rows)), rows[S.FEATURES].to_numpy(float), *more])


def residuals(x, y):
    # Columns of equal length keep the squared and cubed fits well conditioned.
    x = x / np.sqrt((x * x).sum(axis=0))
    q, _ = np.linalg.qr(x)
    return y - q @ (q.T @ y)


def rmse(errors):
    return np.sqrt(np.mean(np.asarray(errors, float) ** 2))


@pytest.fixture(scope="module")
def left_over(rows):
    return residuals(design(rows), rows[S.TARGET].to_numpy(float))


def test_sliding_backtests_and_their_summary(spark, tables, rows):
    plain = backtests.backtest_sliding_pcr(spark, tables).toPandas().set_index("predicted_year")
    logged = backtests.backtest_log_pcr(spark, tables).toPandas().set_index("predicted_year")
    years = [t for t in sorted(rows[S.PERIOD].unique()) if (rows[S.PERIOD] == t - 1).any()]
    assert sorted(plain.index) == sorted(logged.index) == years
    for t in years:
        train, test = rows[rows[S.PERIOD] == t - 1], rows[rows[S.PERIOD] == t]
        y, actual = train[S.TARGET].to_numpy(float), test[S.TARGET].to_numpy(float)
        assert plain.loc[t, "model_rmse"] == pytest.approx(rmse(actual - _pcr_predict(train, test, 3, y)), rel=1e-6)
        assert plain.loc[t, "baseline_rmse"] == pytest.approx(rmse(actual - y.mean()), rel=1e-9)
        assert logged.loc[t, "model_rmse"] == pytest.approx(rmse(actual - np.expm1(_pcr_predict(train, test, 3, np.log1p(y)))), rel=1e-6)
        assert logged.loc[t, "baseline_rmse"] == pytest.approx(rmse(actual - np.expm1(np.log1p(y).mean())), rel=1e-9)
    summary = backtests.backtest_summary(spark, tables).first()
    assert tuple(summary) == pytest.approx((len(years), plain.model_rmse.mean(), plain.baseline_rmse.mean()))


def test_expanding_backtest_with_the_year_beside_the_components(spark, tables, rows):
    found = backtests.backtest_expanding_pcr_trend(spark, tables).toPandas().set_index("predicted_year")
    years = sorted(rows[S.PERIOD].unique())
    assert sorted(found.index) == [t for t in years[1:] if 2017 <= t <= 2022]
    for t in found.index:
        train, test = rows[rows[S.PERIOD] < t], rows[rows[S.PERIOD] == t]
        x = train[S.FEATURES].to_numpy(float)
        mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
        values, vectors = np.linalg.eigh(np.corrcoef(x, rowvar=False))
        vectors = vectors[:, np.argsort(-values)[:3]]

        def regressors(part):
            return np.column_stack([np.ones(len(part)), (part[S.FEATURES].to_numpy(float) - mean) / sd @ vectors, part[S.PERIOD] - years[0]])

        # With a single training year its column is zero, and least squares of smallest norm gives it no weight.
        beta, *_ = np.linalg.lstsq(regressors(train), train[S.TARGET].to_numpy(float), rcond=None)
        if train[S.PERIOD].nunique() == 1:
            beta[-1] = 0.0
        assert found.loc[t, "rmse"] == pytest.approx(rmse(test[S.TARGET] - regressors(test) @ beta), rel=1e-6)


def varies_enough(values):
    """Not nearly constant: the two commonest values are balanced, or a tenth of all values are distinct."""
    counts = pd.Series(values).value_counts()
    if len(counts) < 2:
        return False
    return counts.iloc[0] / counts.iloc[1] <= 95 / 5 or 100 * len(counts) / len(values) > 10


def test_change_backtest_screens_features_in_every_fold(spark, tables):
    changes = features.yoy_change_table(spark, tables).toPandas()
    target, inputs = backtests.CHANGE_TARGET, backtests.CHANGE_FEATURES
    found = backtests.backtest_change_pcr(spark, tables).toPandas().set_index("predicted_year")
    assert len(found) > 0
    for t, row in found.iterrows():
        train, test = changes[changes[S.PERIOD].between(t - 3, t - 1)], changes[changes[S.PERIOD] == t]
        kept = [c for c in inputs if varies_enough(train[c])]
        x, y = train[kept].to_numpy(float), train[target].to_numpy(float)
        mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
        values, vectors = np.linalg.eigh(np.corrcoef(x, rowvar=False))
        vectors = vectors[:, np.argsort(-values)[: min(3, len(kept), len(train) - 1)]]
        beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), (x - mean) / sd @ vectors]), y, rcond=None)
        fitted = beta[0] + (test[kept].to_numpy(float) - mean) / sd @ vectors @ beta[1:]
        assert row.n_features == len(kept)
        assert row.model_rmse == pytest.approx(rmse(test[target] - fitted), rel=1e-6)
        assert row.baseline_rmse == pytest.approx(rmse(test[target] - y.mean()), rel=1e-9)


def test_error_drift_follows_the_ridge_backtest(spark, tables):
    folds = backtests.backtest_ridge(spark, tables).toPandas().set_index("test_year")
    found = backtests.error_drift(spark, tables).toPandas().set_index("test_year")
    assert found.gap.to_dict() == pytest.approx((folds.rmse - folds.mae).to_dict())
    assert set(found.year_rmse_corr.round(9)) == {round(np.corrcoef(folds.index, folds.rmse)[0, 1], 9)}


def test_fit_summary_and_intervals(spark, tables, rows, left_over):
    n, rss = len(rows), (left_over**2).sum()
    tss = ((rows[S.TARGET] - rows[S.TARGET].mean()) ** 2).sum()
    found = regression.ols_fit_summary(spark, tables).first()
    log_lik = -n / 2 * (np.log(2 * np.pi) + np.log(rss / n) + 1)
    assert (found.n, found.df_model, found.df_resid) == (n, 7, n - 8)
    assert found.r2 == pytest.approx(1 - rss / tss)
    assert found.adj_r2 == pytest.approx(1 - rss / (n - 8) / (tss / (n - 1)))
    assert found.f_stat == pytest.approx((tss - rss) / 7 / (rss / (n - 8)))
    assert (found.log_lik, found.aic, found.bic) == pytest.approx((log_lik, -2 * log_lik + 16, -2 * log_lik + 8 * np.log(n)))

    train, test = rows[rows[S.PERIOD] <= 2022], rows[rows[S.PERIOD] == 2023].set_index(S.ROW_ID)
    beta, *_ = np.linalg.lstsq(design(train), train[S.TARGET].to_numpy(float), rcond=None)
    s = np.sqrt(((train[S.TARGET] - design(train) @ beta) ** 2).sum() / (len(train) - 8))
    leverage = ((design(test) @ np.linalg.pinv(design(train))) ** 2).sum(axis=1)
    found = regression.ols_intervals(spark, tables).toPandas().set_index(S.ROW_ID).loc[test.index]
    assert len(found) == len(test)
    assert found.fit.to_numpy() == pytest.approx(design(test) @ beta, rel=1e-6)
    # Thousands of degrees of freedom bring Student's quantile to the normal one, plus (z^3 + z) / (4 df).
    z = 1.959963984540054
    t = z + (z**3 + z) / (4 * (len(train) - 8))
    for low, high, spread in (("conf_lwr", "conf_upr", leverage), ("pred_lwr", "pred_upr", 1 + leverage)):
        assert (found[high] - found.fit).to_numpy() == pytest.approx(t * s * np.sqrt(spread), rel=1e-5)
        assert (found.fit - found[low]).to_numpy() == pytest.approx(t * s * np.sqrt(spread), rel=1e-5)


def test_component_and_ridge_regressions_and_errors_by_state(spark, tables, rows):
    x, y = rows[S.FEATURES].to_numpy(float), rows[S.TARGET].to_numpy(float)
    found = regression.pcr_fit(spark, tables).toPandas().set_index("term")
    values, vectors = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    vectors = vectors[:, np.argsort(-values)[:2]]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), [0, 1]])
    scores = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / x.std(axis=0, ddof=1) @ vectors])
    beta, rss, *_ = np.linalg.lstsq(scores, y, rcond=None)
    error = np.sqrt(np.diag(np.linalg.inv(scores.T @ scores)) * rss[0] / (len(x) - 3))
    terms = found.loc[["intercept", "pc1", "pc2"]]
    assert terms.estimate.to_numpy() == pytest.approx(beta, rel=1e-6)
    assert terms.std_error.to_numpy() == pytest.approx(error, rel=1e-6)
    assert terms.r2.to_numpy() == pytest.approx(1 - rss[0] / ((y - y.mean()) ** 2).sum())

    found = regression.ridge_fit(spark, tables).toPandas().set_index("term").coefficient
    z, target = (x - x.mean(axis=0)) / x.std(axis=0), np.log1p(y)
    slopes = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (target - target.mean()))
    assert found[["intercept", *S.FEATURES]].to_numpy() == pytest.approx([target.mean(), *slopes], rel=1e-6)

    found = regression.error_metrics(spark, tables).toPandas().set_index(S.GROUP)
    fits = regression.ols_intervals(spark, tables).toPandas().merge(rows, on=S.ROW_ID)
    assert set(found.index) == set(fits[S.GROUP])
    for state, part in fits.groupby(S.GROUP):
        errors = part[S.TARGET] - part.fit
        expected = (len(part), rmse(errors), errors.abs().mean(), part[S.TARGET].std())
        assert tuple(found.loc[state, ["n", "rmse", "mae", "actual_sd"]]) == pytest.approx(expected, nan_ok=True)
