"""Regression with an intercept of its own for every zone and every year.

Zone intercepts are removed by centring each zone's rows, so their number
never matters; the few years stay as indicator columns.  One distributed QR
factor of the centred columns then stands for all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import schema as S
from panelforge.config import cut_lineage
from panelforge.jobs.regression import model_frame, triangular_factor
from panelforge.plans.linear import ols
from panelforge.plans.moments import grouped_moments, merge_all

# Relative size below which a standardised feature counts as explained by the intercepts and other features.
TOLERANCE = 1e-8


def weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum((F.col(c) * float(w) for c, w in zip(columns, weights)), F.lit(0.0))


def effects_fit(rows: DataFrame) -> DataFrame:
    """Slopes within zones and years, with standard errors robust to correlation inside a state, beside the pooled slopes.

    ``rows`` has no gaps in the target and the features.  A feature that the
    intercepts and the other features determine has no estimate.
    """
    spark, cols = rows.sparkSession, [*S.FEATURES, S.TARGET]
    per_year = grouped_moments(rows, cols, by=S.PERIOD)
    everything, years = merge_all(list(per_year.values()), cols), sorted(per_year)
    results: dict[str, list[float | None]] = {c: [None] * 4 for c in S.FEATURES}
    if years:
        pooled = ols(everything, S.TARGET, S.FEATURES)
        scale = np.where(everything.sd(0) > 0, everything.sd(0), 1.0)
        values = [((F.col(c) - float(m)) / float(s)).alias(c) for c, m, s in zip(cols, everything.mean, scale)]
        flags = [f"in {year}" for year in years]
        values += [(F.col(S.PERIOD) == year).cast("double").alias(flag) for year, flag in zip(years, flags)]
        scaled, every = rows.select(S.ENTITY, S.GROUP, *values), [*flags, *cols]
        means = scaled.groupBy(S.ENTITY).agg(*[F.avg(c).alias(f"mean {c}") for c in every])
        centred = cut_lineage(scaled.join(means, S.ENTITY).select(S.GROUP, *[(F.col(c) - F.col(f"mean {c}")).alias(c) for c in every]), "centred")

        r = triangular_factor(centred, [F.col(c) for c in every])
        of_years, rest = r[:, : len(years)], r[:, len(years) :]
        # What the year intercepts explain of each feature and of the target.
        explained = np.linalg.pinv(of_years, rcond=1e-10) @ rest
        rest = rest - of_years @ explained
        x, y = rest[:, :-1], rest[:, -1]
        _, d, v = np.linalg.svd(x, full_matrices=False)
        kept = d > TOLERANCE * np.sqrt(everything.n)
        inverse = (v[kept].T / d[kept] ** 2) @ v[kept]
        slopes = inverse @ x.T @ y
        free = np.abs(v[~kept]).max(axis=0, initial=0.0) < 1e-5

        features = [F.col(c) - weighted_sum(flags, explained[:, i]) for i, c in enumerate(S.FEATURES)]
        residual = F.col(S.TARGET) - weighted_sum(flags, explained[:, -1]) - sum((f * float(b) for f, b in zip(features, slopes)), F.lit(0.0))
        names = [f"g{i}" for i in range(len(features))]
        sums = centred.groupBy(S.GROUP).agg(*[F.sum(f * residual).alias(g) for f, g in zip(features, names)])
        products = sums.agg(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names]).first()
        errors = np.sqrt(np.maximum(np.diag(inverse @ np.array(products, float).reshape(len(names), -1) @ inverse), 0.0))
        for i, c in enumerate(S.FEATURES):
            unit = scale[-1] / scale[i]
            if free[i]:
                results[c][:3] = float(slopes[i] * unit), float(errors[i] * unit), float(slopes[i] / errors[i]) if errors[i] > 0 else None
            results[c][3] = None if pooled.aliased[i] else float(pooled.coef[i])
    return spark.createDataFrame([(c, *found) for c, found in results.items()], "feature string, estimate double, std_error double, t_value double, pooled_estimate double")


def panel_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell changes within zones from lasting differences between them: slopes with and without zone and year intercepts."""
    return effects_fit(cut_lineage(model_frame(spark, tables_dir), "model-rows"))
