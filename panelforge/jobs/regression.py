"""Regression jobs: least squares, principal-component regression and ridge.

Every fit reads one set of moments (one aggregation over the rows, p x p
numbers to the driver); scoring and interval bands are linear Column
expressions evaluated where the rows live.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import schema as S
from panelforge.config import cut_lineage
from panelforge.functions import distributions as D
from panelforge.plans.linear import LinearPredictor, OlsFit, ols, pcr, ridge
from panelforge.plans.moments import Moments, grouped_moments, merge_all
from panelforge.sources.panel import current_panel, model_rows

LOG_TARGET = "_log_target"

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("conf_low", T.DoubleType()),
        T.StructField("conf_high", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class PanelModel:
    """A least-squares fit of the target on the seven features, with its rows."""

    rows: DataFrame
    fit: OlsFit

    def residuals(self) -> DataFrame:
        """The model rows with ``fitted`` and ``residual`` added."""
        fitted = self.fit.predictor().column()
        return self.rows.withColumn("fitted", fitted).withColumn("residual", F.col(S.TARGET) - F.col("fitted"))


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-panel rows complete in the target and the seven features."""
    return model_rows(current_panel(spark, tables_dir)).select(
        S.ROW_ID, S.ENTITY, S.GROUP, S.PERIOD, S.PARTY, S.TARGET, *S.FEATURES
    )


def fit_ols(rows: DataFrame, y: str = S.TARGET, xs: list[str] | None = None) -> OlsFit:
    xs = xs or S.FEATURES
    m = grouped_moments(rows, [*xs, y]).get(None)
    if m is None:
        raise ValueError("no complete rows to fit")
    return ols(m, y, xs)


def panel_model(spark: SparkSession, tables_dir: str, reread: bool = False) -> PanelModel:
    """The least-squares model and its rows.

    With ``reread`` the rows are written once first, for callers that pass
    over the residuals more than once.
    """
    rows = model_frame(spark, tables_dir)
    if reread:
        rows = cut_lineage(rows, "model-rows")
    return PanelModel(rows, fit_ols(rows))


def ols_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate, standard error, t test and 95% interval of each term of the least-squares model."""
    fit = panel_model(spark, tables_dir).fit
    return spark.createDataFrame(fit.coefficient_table(0.95), COEFFICIENT_SCHEMA)


def fit_summary(fit: OlsFit) -> dict:
    n = fit.n
    df_model = fit.rank
    df_resid = fit.df_resid
    rss = fit.rss
    r2 = fit.r2
    adj = None if r2 is None or df_resid <= 0 else 1.0 - (1.0 - r2) * (n - 1) / df_resid
    f_stat = None
    if r2 is not None and df_model > 0 and df_resid > 0 and rss > 0:
        f_stat = ((fit.tss - rss) / df_model) / (rss / df_resid)
    log_lik = None if rss <= 0 else -n / 2.0 * (np.log(2 * np.pi) + np.log(rss / n) + 1.0)
    k = df_model + 1
    return dict(
        n=int(n),
        df_model=int(df_model),
        df_resid=int(df_resid),
        r2=r2,
        adj_r2=adj,
        sigma=fit.sigma,
        f_stat=f_stat,
        f_p_value=None if f_stat is None else D.f_sf(f_stat, df_model, df_resid),
        log_lik=None if log_lik is None else float(log_lik),
        aic=None if log_lik is None else float(-2.0 * log_lik + 2.0 * k),
        bic=None if log_lik is None else float(-2.0 * log_lik + k * np.log(n)),
    )


FIT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("df_model", T.IntegerType()),
        T.StructField("df_resid", T.LongType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("adj_r2", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("f_stat", T.DoubleType()),
        T.StructField("f_p_value", T.DoubleType()),
        T.StructField("log_lik", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("bic", T.DoubleType()),
    ]
)


def ols_fit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R squared, adjusted R squared, residual error, F test, likelihood, AIC and BIC."""
    fit = panel_model(spark, tables_dir).fit
    return spark.createDataFrame([fit_summary(fit)], FIT_SUMMARY_SCHEMA)


def interval_bands(rows: DataFrame, fit: OlsFit, level: float = 0.95) -> DataFrame:
    """Fitted value with confidence and prediction bands for each row of ``rows``."""
    s = fit.sigma
    tq = D.t_ppf(0.5 + level / 2.0, fit.df_resid) if fit.df_resid > 0 else None
    fitted = fit.predictor().column()
    h = fit.leverage_column()
    if s is None or tq is None:
        half_c = half_p = F.lit(None).cast("double")
    else:
        half_c = F.lit(tq * s) * F.sqrt(h)
        half_p = F.lit(tq * s) * F.sqrt(F.lit(1.0) + h)
    return rows.select(S.ROW_ID, fitted.alias("fit"), half_c.alias("_hc"), half_p.alias("_hp")).select(
        S.ROW_ID,
        "fit",
        (F.col("fit") - F.col("_hc")).alias("conf_lwr"),
        (F.col("fit") + F.col("_hc")).alias("conf_upr"),
        (F.col("fit") - F.col("_hp")).alias("pred_lwr"),
        (F.col("fit") + F.col("_hp")).alias("pred_upr"),
    )


def ols_intervals(spark: SparkSession, tables_dir: str, fit_until: int = 2022, score_year: int = 2023) -> DataFrame:
    """95% confidence and prediction bands for 2023 rows from a model fitted on earlier years."""
    rows = cut_lineage(model_frame(spark, tables_dir), "model-rows")
    fit = fit_ols(rows.filter(F.col(S.PERIOD) <= fit_until))
    return interval_bands(rows.filter(F.col(S.PERIOD) == score_year), fit)


def error_metrics_by(scored: DataFrame, actual: str, predicted: str, by: list[str]) -> DataFrame:
    """n, RMSE, MAE and sample sd of actuals per group, over rows with both values."""
    both = scored.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    e = F.col(actual) - F.col(predicted)
    return both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.stddev_samp(actual).alias("actual_sd"),
    )


def error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: RMSE, MAE and actual sd of the 2023 interval fits against the observed share."""
    bands = ols_intervals(spark, tables_dir)
    panel = current_panel(spark, tables_dir).select(S.ROW_ID, S.GROUP, S.TARGET)
    return error_metrics_by(bands.join(panel, S.ROW_ID), S.TARGET, "fit", [S.GROUP])


PCR_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def pcr_fit(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Least squares of the share on the first two principal components of the seven features."""
    rows = model_frame(spark, tables_dir)
    m = grouped_moments(rows, [*S.FEATURES, S.TARGET])[None]
    fit = pcr(m, S.TARGET, S.FEATURES, k).fit
    out = []
    for r in fit.coefficient_table(0.95):
        out.append((r["term"], r["estimate"], r["std_error"], r["t_value"], r["p_value"], fit.r2))
    return spark.createDataFrame(out, PCR_SCHEMA)


def ridge_fit(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge of log1p(share) on population-standardised features; coefficients on that scale."""
    rows = model_frame(spark, tables_dir).withColumn(LOG_TARGET, F.log1p(S.TARGET))
    m = grouped_moments(rows, [*S.FEATURES, LOG_TARGET])[None]
    fit = ridge(m, LOG_TARGET, S.FEATURES, alpha)
    data = [("intercept", float(fit.intercept))] + [(c, float(b)) for c, b in zip(S.FEATURES, fit.coef)]
    return spark.createDataFrame(data, "term string, coefficient double")


def left_out_moments(parts: dict[str, Moments], cols: list[str]) -> dict[str, Moments]:
    """For each group the moments of all other groups, merged from both sides so that its own rows never enter."""
    names = sorted(parts)
    before, after = [Moments.empty(cols)], [Moments.empty(cols)]
    for name in names:
        before.append(before[-1].merge(parts[name]))
    for name in reversed(names):
        after.append(parts[name].merge(after[-1]))
    return {name: before[i].merge(after[len(names) - 1 - i]) for i, name in enumerate(names)}


def mean_squared_error(m: Moments, y: str, predictor: LinearPredictor) -> float:
    """Of a linear prediction over the rows behind the moments."""
    weights = np.array([(1.0 if c == y else 0.0) - predictor.coefs.get(c, 0.0) for c in m.cols])
    return float((weights @ m.mean - predictor.intercept) ** 2 + max(weights @ m.cross @ weights, 0.0) / m.n)


def state_influence(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The principal-component regression without each state in turn, and its error on that state.

    One pass gathers moments per state.  Each refit, and its error on the rows
    left out, follow from these, so no rows are read again.
    """
    cols = [*S.FEATURES, S.TARGET]
    parts = grouped_moments(model_frame(spark, tables_dir), cols, by=S.GROUP)
    everything = merge_all(list(parts.values()), cols)
    r2_all = pcr(everything, S.TARGET, S.FEATURES, k).fit.r2 if everything.n > 1 else None
    rows = []
    for state, others in left_out_moments(parts, cols).items():
        own, row = parts[state], dict.fromkeys(("intercept", "pc1", "pc2", "r2", "rmse", "baseline_rmse"))
        refit = pcr(others, S.TARGET, S.FEATURES, k) if others.n > k else None
        if refit and not refit.fit.aliased.any():
            mean = LinearPredictor(float(others.mean[cols.index(S.TARGET)]))
            row = dict(intercept=refit.fit.intercept, pc1=float(refit.fit.coef[0]), pc2=float(refit.fit.coef[1]), r2=refit.fit.r2)
            row |= {name: mean_squared_error(own, S.TARGET, p) ** 0.5 for name, p in (("rmse", refit.predictor()), ("baseline_rmse", mean))}
        rows.append(dict(state_code=state, n_left_out=int(own.n), n_train=int(others.n), r2_all=r2_all, **row))
    return spark.createDataFrame(rows, "state_code string, n_left_out bigint, n_train bigint, intercept double, pc1 double, pc2 double, r2 double, r2_all double, rmse double, baseline_rmse double")


def triangular_factor(rows: DataFrame, cols: list[Column]) -> np.ndarray:
    """R of the QR decomposition of a tall matrix: every task reduces its rows to a factor of its own, these to one.

    Singular values taken from it are as exact as those of the whole matrix;
    from sums of products, half of their digits would be lost.
    """
    width = len(cols)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            factor = np.linalg.qr(np.vstack([factor, batch["x"].flatten().to_numpy().reshape(-1, width)]), mode="r")
        yield pa.RecordBatch.from_pydict({"r": pa.array([factor.ravel().tolist()], pa.list_(pa.float64()))})

    found = [np.array(row["r"]).reshape(-1, width) for row in rows.select(F.array(*cols).alias("x")).mapInArrow(of_batches, "r array<double>").collect()]
    return np.linalg.qr(np.vstack([np.zeros((width, width)), *found]), mode="r")


def collinearity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition number of the least-squares design, and which terms share its weak directions.

    Terms with large variance shares in one dimension of high condition index
    move together.
    """
    terms = ["intercept", *S.FEATURES]
    r = triangular_factor(model_frame(spark, tables_dir), [F.lit(1.0), *map(F.col, S.FEATURES)])
    lengths = np.linalg.norm(r, axis=0)
    _, d, v = np.linalg.svd(r / np.where(lengths > 0, lengths, 1.0))
    own = np.linalg.svd(r, compute_uv=False)
    index = shares = number = None
    if d[-1] > len(terms) * np.finfo(float).eps * d[0]:
        parts = (v / d[:, None]) ** 2
        index, shares, number = d[0] / d, parts / parts.sum(axis=0), float(own[0] / own[-1])
    rows = [(i + 1, t, None if index is None else float(index[i]), None if shares is None else float(shares[i, j]), number) for i in range(len(terms)) for j, t in enumerate(terms)]
    return spark.createDataFrame(rows, "dimension int, term string, condition_index double, variance_share double, condition_number double")
