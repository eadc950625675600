"""Bootstrap, refits without a state, collinearity, trimmed clusters and concentration against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge import schema as S
from panelforge.jobs import  profiling, regression
from panelforge.sources.panel import current_panel


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return current_panel(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def model_rows(panel):
    return panel.dropna(subset=[S.TARGET, *S.FEATURES]).sort_values([S.ENTITY, S.PERIOD, S.ROW_ID])


def test_refits_without_a_state_equal_direct_ones(spark, small_dir, model_rows):
    found = {r.state_code: r for r in regression.state_influence(spark, small_dir).collect()}
    assert set(found) == set(model_rows.state_code)
    for state in sorted(found)[::7]:
        inside = model_rows.state_code == state
        train, test = model_rows[~inside], model_rows[inside]
        mean, sd = train[S.FEATURES].mean(), train[S.FEATURES].std()
        values, vectors = np.linalg.eigh(np.corrcoef(train[S.FEATURES].T))
        top = vectors[:, np.argsort(-values)[:2]]
        top = top * np.sign(top[np.abs(top).argmax(axis=0), [0, 1]])
        design = [np.column_stack([np.ones(len(part)), ((part[S.FEATURES] - mean) / sd).to_numpy() @ top]) for part in (train, test)]
        beta, *_ = np.linalg.lstsq(design[0], train[S.TARGET], rcond=None)
        errors = test[S.TARGET] - design[1] @ beta
        row = found[state]
        assert (row.n_left_out, row.n_train) == (len(test), len(train))
        assert [row.intercept, row.pc1, row.pc2] == pytest.approx(beta.tolist(), rel=1e-6)
        assert row.rmse == pytest.approx((errors**2).mean() ** 0.5) and row.baseline_rmse == pytest.approx(((test[S.TARGET] - train[S.TARGET].mean()) ** 2).mean() ** 0.5)
        assert row.r2 == pytest.approx(1 - ((train[S.TARGET] - design[0] @ beta) ** 2).sum() / ((train[S.TARGET] - train[S.TARGET].mean()) ** 2).sum())


def test_collinearity_equals_the_decomposition_of_the_whole_design(spark, small_dir, model_rows):
    x = np.column_stack([np.ones(len(model_rows)), model_rows[S.FEATURES]])
    _, d, v = np.linalg.svd(x / np.linalg.norm(x, axis=0), full_matrices=False)
    shares = (v / d[:, None]) ** 2
    shares /= shares.sum(axis=0)
    found = {(r.dimension, r.term): r for r in regression.collinearity(spark, small_dir).collect()}
    assert len(found) == 64
    for i in range(8):
        for j, term in enumerate(["intercept", *S.FEATURES]):
            row = found[i + 1, term]
            assert (row.condition_index, row.variance_share) == pytest.approx((d[0] / d[i], shares[i, j]), rel=1e-6, abs=1e-12)
            assert row.condition_number == pytest.approx(np.linalg.cond(x), rel=1e-6)


def test_concentration_curve(spark, small_dir, panel):
    zones = panel.dropna(subset="stations").groupby(["year", "zone"], as_index=False).stations.sum().sort_values(["year", "stations", "zone"], ascending=[True, False, True])
    groups = zones.groupby("year")
    zones["rank"], zones["station_share"] = groups.cumcount() + 1, groups.stations.cumsum() / groups.stations.transform("sum")
    zones["zone_share"] = zones["rank"] / groups.zone.transform("count")
    found = profiling.station_concentration(spark, small_dir).toPandas().sort_values(["year", "rank"])
    for column in ("year", "zone", "stations", "rank", "zone_share", "station_share"):
        assert found[column].tolist() == (zones[column].tolist() if column in ("year", "zone", "rank") else pytest.approx(zones[column].tolist()))
