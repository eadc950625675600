"""Grid lowess against NumPy fits at every row."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.operators.smoothing import lowess_grid


def fits_at(places, x, y, q, robust):
    """Local linear fits at ``places``, each over the q nearest rows."""
    out = []
    for g in places:
        dx = x - g
        u = np.abs(dx) / np.sort(np.abs(dx))[q - 1]
        root = np.sqrt(np.where(u < 1, (1 - u**3) ** 3, 0.0) * robust)
        out.append(np.linalg.lstsq(np.column_stack([root, root * dx]), root * y, rcond=None)[0][0])
    return np.array(out)


def every_row_lowess(x, y, frac=2 / 3, iters=3, points=50):
    q, robust = int(frac * len(x) + 1e-10), np.ones(len(x))
    for _ in range(iters):
        residual = np.abs(y - fits_at(x, x, y, q, robust))
        robust = (1 - np.minimum(residual / (6 * np.median(residual)), 1) ** 2) ** 2
    return fits_at(np.linspace(x.min(), x.max(), points), x, y, q, robust)


@pytest.mark.parametrize("shape", ["even", "heavy tails", "repeated"])
def test_grid_lowess_matches_fits_at_every_row(spark, shape):
    draw = np.random.default_rng(4)
    x = {"even": draw.uniform(0, 10, 1200), "heavy tails": draw.standard_t(3, 1200), "repeated": draw.integers(0, 40, 1200) / 4.0}[shape]
    y = np.sin(x) + draw.normal(scale=0.3, size=len(x))
    y[::37] += 5.0  # gross outliers for the robustness passes
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "k long, x double, y double")
    found = lowess_grid(df, "x", "y", "k")
    assert [g[0] for g in found] == list(range(1, 51))
    assert np.allclose([g[1] for g in found], np.linspace(x.min(), x.max(), 50))
    assert np.abs(np.array([g[2] for g in found]) - every_row_lowess(x, y)).max() < 1e-6 * np.std(y)


def test_grid_lowess_of_one_place_and_of_nothing(spark):
    same = spark.createDataFrame([(i, 2.0, float(i % 2)) for i in range(10)], "k long, x double, y double")
    assert [g[2] for g in lowess_grid(same, "x", "y", "k")] == pytest.approx([0.5] * 50)
    assert lowess_grid(same.limit(0), "x", "y", "k") == []
