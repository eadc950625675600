"""Fill errors against refits without each cell in turn."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows
from panelforge import schema as S
from panelforge.jobs import fill_checks
from panelforge.jobs.fill_checks import FILLED, MEAN, ONE_LINE, ZONE_LINES, fill_accuracy, fill_errors
from panelforge.sources.panel import current_panel


def refilled(measure: str, cells: pd.DataFrame, at: int) -> np.ndarray | None:
    """The values that could stand for one hidden cell, given all others."""
    hidden, others = cells.iloc[at], cells.drop(cells.index[at])
    if measure == MEAN:
        return np.array([others[measure].mean()]) if len(others) else None
    others = others[others.year.between(2018, 2020)] if measure == ONE_LINE else others[others.zone == hidden.zone]
    if measure in (ONE_LINE, *ZONE_LINES):
        if others.year.nunique() < 2:
            return None
        slope, level = np.polyfit(others.year - 2020.0, others[measure], 1)
        return np.array([level + slope * (hidden.year - 2020)])
    return others[measure].to_numpy() if len(others) else None


def by_refits(panel: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for measure in FILLED:
        cells, errors, plain = panel.dropna(subset=[measure]), [], []
        for at in range(len(cells)):
            fills, value = refilled(measure, cells, at), cells[measure].iloc[at]
            if fills is not None:
                errors.append(((fills - value) ** 2).mean())
                plain.append((np.delete(cells[measure].to_numpy(), at).mean() - value) ** 2)
        found = (np.mean(errors) ** 0.5, np.mean(plain) ** 0.5) if errors else (None, None)
        rows.append((measure, len(cells), len(errors), *found))
    return pd.DataFrame(rows, columns=["measure", "n_observed", "n_filled", "rmse", "baseline_rmse"])


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_errors_equal_refits_without_each_cell(spark, folder):
    panel = current_panel(spark, folder).toPandas()
    few = panel[panel.zone.isin(sorted(panel.zone.unique())[:60])]
    rows = current_panel(spark, folder).where(f"zone <= '{few.zone.max()}'")
    assert_same_rows(fill_errors(rows).toPandas(), by_refits(few), rel=1e-6)
    assert fill_accuracy(spark, folder).count() == len(FILLED)


def test_measures_without_values_have_no_error(spark, small_dir):
    found = fill_errors(current_panel(spark, small_dir).where("false")).collect()
    assert {r.measure for r in found} == set(FILLED)
    assert all((r.n_observed, r.n_filled, r.rmse, r.baseline_rmse) == (0, 0, None, None) for r in found)
    one = current_panel(spark, small_dir).where(f"{S.TARGET} is not null and incentives is not null").limit(1)
    assert {r.n_filled for r in fill_errors(one).collect()} == {0}


def test_cells_of_a_zone_are_counted_without_shuffling_a_row_per_measure(spark, small_dir):
    plan = fill_checks._cells(current_panel(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # One such shuffle is left, for the two measures that are summed over all zones before it.
    assert plan.count("Exchange hashpartitioning(measure") == 1
