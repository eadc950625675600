"""Robust locally weighted linear regression (Cleveland's lowess) on a grid.

The smooth is reported at ``points`` equally spaced x values from min to max.
Each local fit uses the nearest ``frac`` share of the rows with tricube
weights; robustness passes reweight rows by the bisquare of their residual
over six median absolute residuals.

A fit at every row would compare all rows with all rows.  Instead x is cut
into a few thousand bins, at quantiles and at equal steps, and one
aggregation per pass sums each bin's weighted moments around its middle.  The
tricube weight is smooth, so its second-order expansion in a bin gives the
sums of any local fit.  Fits at all bin edges yield the residuals by linear
interpolation within a bin.  Bins are narrow where rows are dense, and a
lone row is an edge itself, so the result agrees with fits at every row to
about 1e-6 of the spread of y while a pass costs one scan.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.quantiles import exact_quantiles
from panelforge.operators.ranking import add_positions

# So many edges lie at quantiles of x, and about as many at equal steps, a whole number of steps between two points.
CUTS = 2048
# Edges fitted at a time, which bounds the memory of the fits.
EDGES = 256


def _bandwidths(pos: DataFrame, xs: np.ndarray, q: int) -> np.ndarray:
    """Distance from each grid point to its q-th nearest row.

    The q nearest rows are consecutive in x order, so it is the smallest,
    over all runs of q rows, of the larger distance to the run's two ends.
    """
    ends = pos.select("_pos", F.col("_x").alias("_lo")).join(
        pos.select((F.col("_pos") - F.lit(q - 1)).alias("_pos"), F.col("_x").alias("_hi")), "_pos"
    )
    aggs = [F.min(F.greatest(F.lit(float(x)) - F.col("_lo"), F.col("_hi") - F.lit(float(x)))) for x in xs]
    return np.array(ends.agg(*aggs).first(), dtype=float)


def _edge_bandwidths(bins: np.ndarray, xs: np.ndarray, q: int) -> np.ndarray:
    """The same distance from order statistics: exact at each bin's least and largest row, even steps between.

    ``bins`` holds one row (count, least x, largest x) per filled bin.
    """
    after = np.cumsum(bins[:, 0])
    ranks = np.column_stack([after - bins[:, 0] + 1, after]).ravel()
    values = bins[:, 1:].ravel()

    def reach(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return xs - np.interp(first, ranks, values), np.interp(first + q - 1, ranks, values) - xs

    # Moving the run right shortens its left reach and lengthens the right one: find where they cross.
    low, high = np.ones(len(xs)), np.full(len(xs), after[-1] - q + 1)
    while (low < high).any():
        middle = np.floor((low + high) / 2)
        left, right = reach(middle)
        crossed = right >= left
        low, high = np.where(crossed, low, np.minimum(middle + 1, high)), np.where(crossed, middle, high)
    return np.minimum(np.maximum(*reach(low)), np.maximum(*reach(np.maximum(low - 1, 1))))


def _local_fits(sums: np.ndarray, middles: np.ndarray, xs: np.ndarray, hs: np.ndarray) -> np.ndarray:
    """Weighted local linear fit at each x.

    ``sums`` holds per bin the sums of b, b d, b d^2, b y, b y d and b y d^2,
    with b a row's robustness weight and d its distance from the bin's middle.
    """
    fits = []
    for at in range(0, len(xs), EDGES):
        dx = middles - xs[at : at + EDGES, None]
        h = hs[at : at + EDGES, None]
        u = np.minimum(np.abs(dx) / h, 1.0)
        rest = 1.0 - u * u * u
        # Tricube weight and its first two derivatives by x.
        w0 = rest * rest * rest
        w1 = -9.0 * u * u * rest * rest * np.sign(dx) / h
        w2 = (54.0 * u * u * u * u * rest - 18.0 * u * rest * rest) / (h * h)
        # Taylor coefficients of the weight times 1, dx and dx^2.
        terms = (
            (w0, w1, w2 / 2.0),
            (w0 * dx, w1 * dx + w0, w2 * dx / 2.0 + w1),
            (w0 * dx * dx, (w1 * dx + 2.0 * w0) * dx, (w2 * dx / 2.0 + 2.0 * w1) * dx + w0),
        )
        s0, s1, s2 = (a @ sums[:, 0] + b @ sums[:, 1] + c @ sums[:, 2] for a, b, c in terms)
        t0, t1 = (a @ sums[:, 3] + b @ sums[:, 4] + c @ sums[:, 5] for a, b, c in terms[:2])
        det = s0 * s2 - s1 * s1
        flat = det <= 1e-12 * s0 * np.maximum(s2, 1e-300)
        with np.errstate(divide="ignore", invalid="ignore"):
            # Centred at x, the local line's value there is its intercept; without spread it is the mean.
            fits.append(np.where(s0 > 0, np.where(flat, t0 / s0, (s2 * t0 - s1 * t1) / det), np.nan))
    return np.concatenate(fits)


def _interpolated(edges: np.ndarray, fits: np.ndarray) -> Callable[[str], Column]:
    known = np.nan_to_num(fits)

    @F.pandas_udf("double")
    def smooth(place: pd.Series) -> pd.Series:
        return pd.Series(np.interp(place, edges, known))

    return smooth


def lowess_grid(df: DataFrame, x: str, y: str, key: str, frac: float = 2.0 / 3.0, iters: int = 3, points: int = 50) -> list[tuple[int, float, float | None]]:
    """[(point, x, smoothed)] for ``points`` (two or more) grid values; rows with a null x or y are left out.

    Where more than ``frac`` of the rows share one x, the bandwidth is one step.
    """
    rows = df.select(F.col(key).alias("_k"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).dropna().persist()
    try:
        n, lo, hi = rows.agg(F.count(F.lit(1)), F.min("_x"), F.max("_x")).first()
        if not n:
            return []
        q = min(n, max(1, int(frac * n + 1e-10)))
        grid = np.linspace(lo, hi, points)
        steps = np.linspace(lo, hi, -(-CUTS // (points - 1)) * (points - 1) + 1)
        quantiles = rows.approxQuantile("_x", np.linspace(0, 1, CUTS).tolist(), 0.25 / CUTS)
        edges = np.unique(np.concatenate([grid, steps, quantiles]))

        @F.pandas_udf("int")
        def bin_of(place: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(edges, place, side="right"))

        binned = rows.withColumn("_bin", bin_of("_x"))
        extent = binned.groupBy("_bin").agg(F.count(F.lit(1)), F.min("_x"), F.max("_x")).orderBy("_bin").collect()
        order = {r[0]: i for i, r in enumerate(extent)}
        bins = np.array([r[1:] for r in extent], dtype=float)
        middles = bins[:, 1] / 2 + bins[:, 2] / 2
        middle_of = np.zeros(len(edges) + 1)
        middle_of[list(order)] = middles

        @F.pandas_udf("double")
        def offset(place: pd.Series, number: pd.Series) -> pd.Series:
            return place - middle_of[number]

        binned = binned.withColumn("_d", offset("_x", "_bin"))

        def moments(weighted: DataFrame) -> np.ndarray:
            b, by = F.col("_b"), F.col("_b") * F.col("_y")
            found = weighted.groupBy("_bin").agg(*[F.sum(v * d) for v in (b, by) for d in (F.lit(1.0), F.col("_d"), F.col("_d") * F.col("_d"))]).collect()
            return np.array([r[1:] for r in sorted(found, key=lambda r: order[r[0]])], dtype=float)

        hs = _edge_bandwidths(bins, edges, q)
        pos = add_positions(rows.select("_k", "_x"), [], ["_x", "_k"], name="_pos", few_groups=True)
        shown = np.searchsorted(edges, grid)
        hs[shown] = _bandwidths(pos, grid, q)
        hs = np.maximum(hs, (hi - lo) / CUTS or 1.0)
        fits = _local_fits(moments(binned.withColumn("_b", F.lit(1.0))), middles, edges, hs)
        for _ in range(iters):
            resid = binned.withColumn("_r", F.col("_y") - _interpolated(edges, fits)("_x"))
            med = exact_quantiles(resid.select(F.abs("_r").alias("value"), "_k"), [], [0.5], value="value").first()["q_0"]
            if not med:
                break
            u = F.least(F.abs(F.col("_r") / F.lit(6.0 * med)), F.lit(1.0))
            fits = _local_fits(moments(resid.withColumn("_b", F.pow(F.lit(1.0) - u * u, 2))), middles, edges, hs)
        return [(g + 1, float(at), None if np.isnan(fit) else float(fit)) for g, (at, fit) in enumerate(zip(grid, fits[shown]))]
    finally:
        rows.unpersist()
