"""One report job: PCA of the features, a principal-component regression, and its checks.

The report is a long table of (section, item, statistic, p_value) rows so
that one DataFrame carries the variance table, the regression coefficients
and fit, and the residual checks of the regression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import schema as S
from panelforge.jobs.diagnostics import checks_table
from panelforge.jobs.regression import fit_summary, model_frame
from panelforge.plans.moments import grouped_moments
from panelforge.plans.linear import pcr

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def pca_regression_report(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """PCA variance shares, the PCR of the share on the first two components, and its diagnostics."""
    rows = model_frame(spark, tables_dir)
    m = grouped_moments(rows, [*S.FEATURES, S.TARGET])[None]
    model = pcr(m, S.TARGET, S.FEATURES, k)
    pca, fit = model.pca, model.fit
    out = []
    share = pca.eigenvalues / len(S.FEATURES)
    for j, (v, c) in enumerate(zip(share, np.cumsum(share))):
        out.append(("pca_variance", f"pc{j + 1}_share", float(v), None))
        out.append(("pca_variance", f"pc{j + 1}_cumulative", float(c), None))
    for r in fit.coefficient_table(0.95):
        out.append(("pcr_coefficient", r["term"], r["estimate"], r["p_value"]))
    summary = fit_summary(fit)
    for name in ("r2", "adj_r2", "sigma", "f_stat", "aic", "bic"):
        out.append(("pcr_fit", name, summary[name], summary["f_p_value"] if name == "f_stat" else None))
    scores = rows.select(S.ROW_ID, S.ENTITY, S.PERIOD, S.TARGET, *pca.score_columns(k))
    pcs = [f"pc{j + 1}" for j in range(k)]
    res = scores.withColumn("fitted", fit.predictor().column()).withColumn("residual", F.col(S.TARGET) - F.col("fitted"))
    for test, stat, p in checks_table(fit, res, S.TARGET, pcs, [S.ENTITY, S.PERIOD, S.ROW_ID], S.ROW_ID):
        out.append(("pcr_check", test, stat, p))
    return spark.createDataFrame(out, REPORT_SCHEMA)
