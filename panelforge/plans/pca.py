"""Principal components of standardised features, fitted from moments.

The fit is a p x p eigen-decomposition of the correlation matrix, done on the
driver; the scores are linear Column expressions, so projecting any number of
rows (training or new) is one projection inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.plans.moments import Moments


@dataclass(frozen=True)
class PcaModel:
    features: tuple[str, ...]
    n: float
    center: np.ndarray
    scale: np.ndarray
    eigenvalues: np.ndarray  # descending
    rotation: np.ndarray  # column j is component j + 1

    def z_columns(self) -> list[Column]:
        return [
            (F.col(c) - F.lit(float(m))) / F.lit(float(s)) if s > 0 else F.lit(0.0)
            for c, m, s in zip(self.features, self.center, self.scale)
        ]

    def score_column(self, j: int) -> Column:
        """Score of component j (0-based) as a Column."""
        z = self.z_columns()
        expr = None
        for i, zi in enumerate(z):
            term = zi * F.lit(float(self.rotation[i, j]))
            expr = term if expr is None else expr + term
        return expr

    def score_columns(self, k: int, prefix: str = "pc") -> list[Column]:
        return [self.score_column(j).alias(f"{prefix}{j + 1}") for j in range(k)]

    def loadings(self) -> np.ndarray:
        return self.rotation * np.sqrt(np.maximum(self.eigenvalues, 0.0))


def orient(vectors: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Sign each column so its largest absolute entry is positive; near-ties go to the earlier row."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        a = np.abs(out[:, j])
        top = a.max()
        i = int(np.flatnonzero(a >= top - tol)[0])
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def fit_pca(m: Moments, features: list[str]) -> PcaModel:
    """PCA of ``features`` standardised with mean and sample sd over the moment rows."""
    idx = m.index(features)
    cov = m.cov(ddof=1)[np.ix_(idx, idx)]
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    safe = np.where(sd > 0, sd, 1.0)
    corr = cov / np.outer(safe, safe)
    corr[sd == 0, :] = 0.0
    corr[:, sd == 0] = 0.0
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals, kind="stable")
    vals = np.maximum(vals[order], 0.0)
    vecs = orient(vecs[:, order])
    return PcaModel(tuple(features), m.n, m.mean[idx].copy(), sd, vals, vecs)
