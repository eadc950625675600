"""Least squares, ridge and principal-component regression from moments.

Every fit here reads only a ``Moments`` object, so fitting costs one
aggregation over the rows however many models or folds are fitted, and every
fitted model is a linear Column expression for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions import distributions as D
from panelforge.plans.moments import Moments
from panelforge.plans.pca import PcaModel, fit_pca

ALIAS_TOL = 1e-7


@dataclass(frozen=True)
class LinearPredictor:
    """intercept + sum(coef * column), the scoring half of any linear model."""

    intercept: float
    coefs: dict = field(default_factory=dict)

    def column(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, b in self.coefs.items():
            if b != 0.0:
                expr = expr + F.col(c) * F.lit(float(b))
        return expr


def transform_moments(m: Moments, names: list[str], weights: np.ndarray, offsets: np.ndarray) -> Moments:
    """Moments of new variables v = weights' x + offsets, with x the moment columns."""
    mean = weights.T @ m.mean + offsets
    cross = weights.T @ m.cross @ weights
    return Moments(tuple(names), m.n, mean, cross)


@dataclass(frozen=True)
class OlsFit:
    y: str
    terms: tuple[str, ...]
    n: float
    intercept: float
    coef: np.ndarray  # NaN where aliased
    aliased: np.ndarray
    means: np.ndarray
    ymean: float
    sxx_inv: np.ndarray  # inverse centred cross-products; zero rows for aliased terms
    rss: float
    tss: float
    rank: int

    @property
    def df_resid(self) -> float:
        return self.n - 1 - self.rank

    @property
    def sigma(self) -> float | None:
        if self.df_resid <= 0:
            return None
        return float(np.sqrt(max(self.rss, 0.0) / self.df_resid))

    @property
    def r2(self) -> float | None:
        return None if self.tss <= 0 else 1.0 - self.rss / self.tss

    def predictor(self) -> LinearPredictor:
        coefs = {t: (0.0 if a else float(b)) for t, b, a in zip(self.terms, self.coef, self.aliased)}
        return LinearPredictor(self.intercept, coefs)

    def leverage_column(self) -> Column:
        """h = 1/n + (x - mean)' Sxx^-1 (x - mean): the hat-matrix diagonal."""
        d = [F.col(t) - F.lit(float(mu)) for t, mu in zip(self.terms, self.means)]
        expr = F.lit(1.0 / self.n)
        p = len(self.terms)
        for i in range(p):
            for j in range(i, p):
                w = self.sxx_inv[i, j] * (1.0 if i == j else 2.0)
                if w != 0.0:
                    expr = expr + d[i] * d[j] * F.lit(float(w))
        return expr

    def coefficient_table(self, level: float = 0.95) -> list[dict]:
        """Estimate, standard error, t, two-sided p and interval per term, intercept first."""
        s = self.sigma
        df = self.df_resid
        tq = D.t_ppf(0.5 + level / 2.0, df) if df > 0 else None
        rows = []
        keep = ~self.aliased
        m = self.means
        var_int = None
        if s is not None:
            var_int = s * s * (1.0 / self.n + float(m[keep] @ self.sxx_inv[np.ix_(keep, keep)] @ m[keep]))
        entries = [("intercept", self.intercept, var_int, False)]
        for i, t in enumerate(self.terms):
            v = None if s is None else s * s * self.sxx_inv[i, i]
            entries.append((t, self.coef[i], v, bool(self.aliased[i])))
        for name, est, var, aliased in entries:
            if aliased:
                rows.append(dict(term=name, estimate=None, std_error=None, t_value=None, p_value=None, conf_low=None, conf_high=None))
                continue
            se = None if var is None or var < 0 else float(np.sqrt(var))
            tv = None if se is None or se == 0 else float(est) / se
            rows.append(
                dict(
                    term=name,
                    estimate=float(est),
                    std_error=se,
                    t_value=tv,
                    p_value=D.t_two_sided(tv, df) if tv is not None else None,
                    conf_low=None if se is None or tq is None else float(est) - tq * se,
                    conf_high=None if se is None or tq is None else float(est) + tq * se,
                )
            )
        return rows


def ols(m: Moments, y: str, xs: list[str]) -> OlsFit:
    """Least squares of y on xs with an intercept.

    Terms are taken in order; one whose residual variance on the earlier kept
    terms is (relatively) zero is aliased, as a pivoting QR would find it.
    """
    ix = m.index(xs)
    iy = m.index([y])[0]
    sxx = m.cross[np.ix_(ix, ix)]
    sxy = m.cross[ix, iy]
    syy = float(m.cross[iy, iy])
    p = len(xs)
    kept: list[int] = []
    aliased = np.zeros(p, dtype=bool)
    for j in range(p):
        sjj = sxx[j, j]
        if sjj <= 0:
            aliased[j] = True
            continue
        if kept:
            a = sxx[np.ix_(kept, kept)]
            b = sxx[kept, j]
            resid = sjj - b @ np.linalg.solve(a, b)
        else:
            resid = sjj
        if resid <= ALIAS_TOL * sjj:
            aliased[j] = True
        else:
            kept.append(j)
    coef = np.full(p, np.nan)
    inv = np.zeros((p, p))
    if kept:
        a = sxx[np.ix_(kept, kept)]
        ainv = np.linalg.inv(a)
        beta = ainv @ sxy[kept]
        coef[kept] = beta
        inv[np.ix_(kept, kept)] = ainv
        explained = float(beta @ sxy[kept])
    else:
        explained = 0.0
    means = m.mean[ix]
    used = np.where(aliased, 0.0, coef)
    intercept = float(m.mean[iy] - used @ means)
    rss = max(syy - explained, 0.0)
    return OlsFit(y, tuple(xs), m.n, intercept, coef, aliased, means, float(m.mean[iy]), inv, rss, syy, len(kept))


@dataclass(frozen=True)
class RidgeFit:
    intercept: float
    coef: np.ndarray  # on the standardised scale
    features: tuple[str, ...]
    center: np.ndarray
    scale: np.ndarray  # population sd; zero-variance features keep scale 1

    def predictor(self) -> LinearPredictor:
        raw = self.coef / self.scale
        return LinearPredictor(float(self.intercept - raw @ self.center), dict(zip(self.features, raw)))


def ridge(m: Moments, y: str, xs: list[str], alpha: float = 1.0) -> RidgeFit:
    """Minimise RSS + alpha * |b|^2 on population-standardised features; intercept unpenalised."""
    ix = m.index(xs)
    iy = m.index([y])[0]
    sd = np.sqrt(np.maximum(np.diag(m.cross)[ix] / m.n, 0.0))
    scale = np.where(sd > 0, sd, 1.0)
    ztz = m.cross[np.ix_(ix, ix)] / np.outer(scale, scale)
    zty = m.cross[ix, iy] / scale
    b = np.linalg.solve(ztz + alpha * np.eye(len(xs)), zty)
    return RidgeFit(float(m.mean[iy]), b, tuple(xs), m.mean[ix].copy(), scale)


@dataclass(frozen=True)
class PcrFit:
    pca: PcaModel
    k: int
    fit: OlsFit  # regression on pc1..pck and any extra raw terms
    extra: tuple[str, ...]

    def predictor(self) -> LinearPredictor:
        """The PCR as a linear function of the raw columns."""
        b = np.where(self.fit.aliased, 0.0, self.fit.coef)
        w = self.pca.rotation[:, : self.k] / np.where(self.pca.scale > 0, self.pca.scale, np.inf)[:, None]
        coef_x = w @ b[: self.k]
        coefs = dict(zip(self.pca.features, coef_x))
        intercept = self.fit.intercept - float(coef_x @ self.pca.center)
        for name, bj in zip(self.extra, b[self.k:]):
            coefs[name] = coefs.get(name, 0.0) + float(bj)
        return LinearPredictor(intercept, coefs)


def pcr(m: Moments, y: str, xs: list[str], k: int, extra: list[str] | None = None) -> PcrFit:
    """Regress y on the first k principal components of xs (plus raw ``extra`` terms)."""
    extra = list(extra or [])
    if y in xs:
        raise ValueError("the target cannot be one of the PCA inputs")
    pca = fit_pca(m, xs)
    k = min(k, len(xs))
    cols = list(m.cols)
    weights = np.zeros((len(cols), k + len(extra) + 1))
    offsets = np.zeros(k + len(extra) + 1)
    safe = np.where(pca.scale > 0, pca.scale, np.inf)
    for j in range(k):
        for i, f in enumerate(xs):
            weights[cols.index(f), j] = pca.rotation[i, j] / safe[i]
        offsets[j] = -float(sum(pca.rotation[i, j] / safe[i] * pca.center[i] for i in range(len(xs))))
    for e, name in enumerate(extra):
        weights[cols.index(name), k + e] = 1.0
    weights[cols.index(y), -1] = 1.0
    names = [f"pc{j + 1}" for j in range(k)] + extra + [y]
    tm = transform_moments(m, names, weights, offsets)
    return PcrFit(pca, k, ols(tm, y, names[:-1]), tuple(extra))
