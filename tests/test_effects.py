"""Zone and year intercepts against a dense regression with an indicator column for each of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelforge import schema as S
from panelforge.jobs.effects import effects_fit
from panelforge.jobs.regression import model_frame


def dense(rows: pd.DataFrame) -> dict[str, tuple[float, float]]:
    indicators = pd.get_dummies(rows[[S.ENTITY, S.PERIOD]].astype(str)).to_numpy(float)
    both = rows[[*S.FEATURES, S.TARGET]]
    both = ((both - both.mean()) / both.std()).to_numpy()
    left = both - indicators @ np.linalg.lstsq(indicators, both, rcond=1e-10)[0]
    x, y = left[:, :-1], left[:, -1]
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    sums = pd.DataFrame(x * (y - x @ slopes)[:, None]).groupby(rows[S.GROUP].to_numpy()).sum().to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ sums.T @ sums @ inverse))
    unit = rows[S.TARGET].std() / rows[S.FEATURES].std().to_numpy()
    return dict(zip(S.FEATURES, zip(slopes * unit, errors * unit)))


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return model_frame(spark, small_dir).toPandas()


def found(spark, rows: pd.DataFrame) -> dict:
    return {r.feature: r for r in effects_fit(spark.createDataFrame(rows)).collect()}


def test_slopes_and_errors_equal_a_dense_fit(spark, rows):
    result = found(spark, rows)
    pooled = np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[S.FEATURES]]), rows[S.TARGET], rcond=None)[0][1:]
    for (feature, (slope, error)), plain in zip(dense(rows).items(), pooled):
        r = result[feature]
        assert (r.estimate, r.std_error, r.t_value) == pytest.approx((slope, error, slope / error), rel=1e-6)
        assert r.pooled_estimate == pytest.approx(plain, rel=1e-5)


def test_features_that_others_determine_have_no_estimate(spark, rows):
    changed = rows.copy()
    # One feature never changes within a zone; two others differ by a year's constant.
    changed["bachelor_attainment"] = changed.groupby(S.ENTITY)["bachelor_attainment"].transform("first")
    changed["incentives"] = 2 * changed["stations"] + changed[S.PERIOD]
    result = found(spark, changed)
    lost = {"bachelor_attainment", "incentives", "stations"}
    assert {f for f, r in result.items() if r.estimate is None and r.std_error is None and r.t_value is None} == lost
    single = rows.drop_duplicates(S.ENTITY).head(1).assign(zone="made-up zone with one row", ev_share_pct=99.0)
    more = found(spark, pd.concat([rows, single]))
    assert more["stations"].estimate == pytest.approx(found(spark, rows)["stations"].estimate, rel=1e-8)


def test_no_rows_give_features_without_estimates(spark, small_dir):
    result = effects_fit(model_frame(spark, small_dir).where("false")).collect()
    assert [r.feature for r in result] == S.FEATURES and all(tuple(r)[1:] == (None,) * 4 for r in result)
