"""Mergeable first and second moments, the shared core of every linear model.

One Spark aggregation returns, per group (usually per period), the row count,
the means and the centred cross-products of a set of columns.  Spark's
``covar_pop`` is computed with a numerically stable update-and-merge rule, so
no raw squares of large values (years, populations) are ever summed.  Groups
merge exactly with the pairwise formula of Chan, Golub and LeVeque, so the
moments of any union of periods (a backtest fold) follow without touching the
rows again.  Only groups x p^2 numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    cols: tuple[str, ...]
    n: float
    mean: np.ndarray
    cross: np.ndarray  # sum over rows of (x - mean)(x - mean)'

    @staticmethod
    def empty(cols: list[str]) -> "Moments":
        p = len(cols)
        return Moments(tuple(cols), 0.0, np.zeros(p), np.zeros((p, p)))

    def merge(self, other: "Moments") -> "Moments":
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        cross = self.cross + other.cross + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(self.cols, n, mean, cross)

    def index(self, names: list[str]) -> list[int]:
        return [self.cols.index(c) for c in names]

    def cov(self, ddof: int = 1) -> np.ndarray:
        return self.cross / (self.n - ddof)

    def sd(self, ddof: int = 1) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.cross) / (self.n - ddof), 0.0))


def merge_all(parts: list[Moments], cols: list[str]) -> Moments:
    out = Moments.empty(cols)
    for m in parts:
        out = out.merge(m)
    return out


def grouped_moments(df: DataFrame, cols: list[str], by: str | None = None) -> dict:
    """Moments of ``cols`` over rows complete in them, per value of ``by``.

    Returns {group value: Moments}; without ``by`` the single key is None.
    The number of groups must be small (periods), as the result is collected.
    """
    rows = df.dropna(subset=cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    grouped = rows.groupBy(by).agg(*aggs) if by else rows.agg(*aggs)
    out = {}
    p = len(cols)
    for r in grouped.collect():
        n = float(r["_n"])
        if n == 0:
            continue
        mean = np.array([r[f"_m{i}"] for i in range(p)], dtype=float)
        cross = np.zeros((p, p))
        for i, j in pairs:
            v = (r[f"_c{i}_{j}"] or 0.0) * n
            cross[i, j] = cross[j, i] = v
        out[r[by] if by else None] = Moments(tuple(cols), n, mean, cross)
    return out
