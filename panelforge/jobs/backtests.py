"""Backtest jobs: does a model fitted on earlier years predict the next year?

Each job reads the current panel from ``tables_dir``, keeps rows with the
target and the seven features, and reports one row per fold.  All folds of
a job are fitted from one aggregation of per-year moments and scored in one
pass (see ``panelforge.plans.backtest``).
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import schema as S
from panelforge.config import cut_lineage, run_folder
from panelforge.operators.features import near_zero_variance_by, period_change
from panelforge.plans import backtest as B
from panelforge.plans.linear import LinearPredictor, pcr, ridge
from panelforge.plans.moments import grouped_moments
from panelforge.sources.panel import current_panel, model_rows
from panelforge.sources.tables import table_path
from panelforge.streaming.scoring import read_scores, save_model, start_scoring

LOG_TARGET = "_log_target"
YEAR_TERM = "_year"


def model_frame(panel: DataFrame) -> DataFrame:
    """The panel's model rows, written once: the moments pass and the scoring pass both read them.

    Writing them cuts the de-duplication shuffle of the current panel from
    the second pass and leaves both passes a narrow, columnar scan.
    """
    return cut_lineage(
        model_rows(panel).select(
            S.ROW_ID,
            S.PERIOD,
            S.TARGET,
            *S.FEATURES,
            F.log1p(S.TARGET).alias(LOG_TARGET),
            F.col(S.PERIOD).cast("double").alias(YEAR_TERM),
        ),
        "model-rows",
    )


def _model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_frame(current_panel(spark, tables_dir))


def _per_year(rows: DataFrame, cols: list[str]) -> dict:
    return grouped_moments(rows, cols, by=S.PERIOD)


def _counts(per_year: dict) -> dict:
    return {y: int(m.n) for y, m in per_year.items()}


MOMENT_COLS = [*S.FEATURES, S.TARGET, LOG_TARGET, YEAR_TERM]


def _rows_per_year(spark: SparkSession, tables_dir: str) -> dict[int, int]:
    rows = model_rows(current_panel(spark, tables_dir))
    return {r[S.PERIOD]: r["n"] for r in rows.groupBy(S.PERIOD).agg(F.count(F.lit(1)).alias("n")).collect()}


def expanding_fold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding folds over present years: all earlier years train, test years 2017 to 2022."""
    counts = _rows_per_year(spark, tables_dir)
    return B.fold_table(spark, B.expanding_folds(list(counts), 2017, 2022), counts)


def sliding_fold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding folds: the three latest present years before a test year train."""
    counts = _rows_per_year(spark, tables_dir)
    return B.fold_table(spark, B.sliding_folds_observed(list(counts), 3), counts)


def _pcr_models(per_year, folds, k, target=S.TARGET, extra=None, baseline_col=None):
    models = []
    for f in folds:
        m = B.train_moments(per_year, f, MOMENT_COLS)
        predictor = None
        if m.n > 1:
            predictor = pcr(m, target, S.FEATURES, k, extra=extra).predictor()
        base = None
        if m.n > 0:
            base = float(m.mean[m.index([baseline_col or target])[0]])
        models.append(B.FoldModel(f.test, int(m.n), predictor, base, {}))
    return models


def baseline_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting year t by the mean of year t - 1, plain and through log1p."""
    rows = _model_frame(spark, tables_dir)
    per_year = _per_year(rows, MOMENT_COLS)
    folds = B.sliding_folds_calendar(list(per_year), 1)
    plain = [B.FoldModel(f.test, 0, None, float(B.train_moments(per_year, f, MOMENT_COLS).mean[MOMENT_COLS.index(S.TARGET)]), {}) for f in folds]
    logged = [B.FoldModel(f.test, 0, None, float(B.train_moments(per_year, f, MOMENT_COLS).mean[MOMENT_COLS.index(LOG_TARGET)]), {}) for f in folds]
    a = B.score_folds(rows, S.PERIOD, plain, [], S.TARGET).select("test_year", "baseline_rmse")
    b = B.score_folds(rows, S.PERIOD, logged, [], S.TARGET, inverse=F.expm1).select(
        "test_year", F.col("baseline_rmse").alias("baseline_rmse_log")
    )
    return a.join(b, "test_year")


def holdout_pcr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component PCR fitted on one year and scored on the next: 2016 on 2017, 2022 on 2023."""
    rows = _model_frame(spark, tables_dir)
    per_year = _per_year(rows, MOMENT_COLS)
    pairs = [(2016, 2017), (2022, 2023)]
    folds = [B.Fold(t, (tr,)) for tr, t in pairs]
    models = []
    for f in folds:
        m = B.train_moments(per_year, f, MOMENT_COLS)
        ok = m.n > 1 and f.test in per_year
        predictor = pcr(m, S.TARGET, S.FEATURES, 2).predictor() if ok else None
        base = float(m.mean[MOMENT_COLS.index(S.TARGET)]) if ok else None
        models.append(B.FoldModel(f.test, int(m.n), predictor, base, {"train_year": f.train[0]}))
    scored = B.score_folds(rows, S.PERIOD, models, S.FEATURES, S.TARGET, extra_schema=[("train_year", T.IntegerType())])
    ok = F.col("n_train") > 0
    return scored.select(
        "train_year",
        "test_year",
        "n_train",
        "n_test",
        F.when(ok, F.col("rmse")).alias("rmse"),
        F.when(ok, F.col("target_sd")).alias("target_sd"),
        F.when(ok, F.col("baseline_rmse")).alias("baseline_rmse"),
    )


def backtest_expanding_pcr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding-window three-component PCR; one RMSE per test year."""
    rows = _model_frame(spark, tables_dir)
    per_year = _per_year(rows, MOMENT_COLS)
    folds = B.expanding_folds(list(per_year), 2017, 2022)
    scored = B.score_folds(rows, S.PERIOD, _pcr_models(per_year, folds, 3), S.FEATURES, S.TARGET)
    return scored.select(F.col("test_year").alias("predicted_year"), "n_train", "n_test", "rmse")


def backtest_expanding_pcr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding-window PCR with the raw year as an extra regressor beside three components."""
    rows = _model_frame(spark, tables_dir)
    per_year = _per_year(rows, MOMENT_COLS)
    folds = B.expanding_folds(list(per_year), 2017, 2022)
    models = _pcr_models(per_year, folds, 3, extra=[YEAR_TERM])
    scored = B.score_folds(rows, S.PERIOD, models, [*S.FEATURES, YEAR_TERM], S.TARGET)
    return scored.select(F.col("test_year").alias("predicted_year"), "n_train", "n_test", "rmse")


def backtest_sliding_pcr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-year sliding window PCR (three components) against the training-mean baseline."""
    rows = _model_frame(spark, tables_dir)
    per_year = _per_year(rows, MOMENT_COLS)
    folds = B.sliding_folds_calendar(list(per_year), 1)
    scored = B.score_folds(rows, S.PERIOD, _pcr_models(per_year, folds, 3), S.FEATURES, S.TARGET)
    return scored.select(F.col("test_year").alias("predicted_year"), F.col("rmse").alias("model_rmse"), "baseline_rmse")


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain means of the sliding PCR fold RMSEs, for model and baseline."""
    folds = backtest_sliding_pcr(spark, tables_dir)
    return folds.agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("model_rmse").alias("mean_model_rmse"),
        F.avg("baseline_rmse").alias("mean_baseline_rmse"),
    )


def backtest_log_pcr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-year sliding PCR fitted on log1p(share), scored on the share's own scale."""
    rows = _model_frame(spark, tables_dir)
    per_year = _per_year(rows, MOMENT_COLS)
    folds = B.sliding_folds_calendar(list(per_year), 1)
    models = _pcr_models(per_year, folds, 3, target=LOG_TARGET)
    scored = B.score_folds(rows, S.PERIOD, models, S.FEATURES, S.TARGET, inverse=F.expm1)
    return scored.select(F.col("test_year").alias("predicted_year"), F.col("rmse").alias("model_rmse"), "baseline_rmse")


def ridge_errors(rows: DataFrame, alphas: Sequence[float] = (1.0,)) -> DataFrame:
    """Three-year sliding ridge on log1p(share) over ``model_frame`` rows, one row per alpha and test year.

    Errors are on the share's own scale; baseline_rmse is that of the
    training rows' mean share.  All alphas share one pass for the moments
    and one for the scores.
    """
    per_year = _per_year(rows, MOMENT_COLS)
    models = []
    extra_schema = [(name, T.DoubleType()) for name in ("alpha", "intercept", *(f"coef_{c}" for c in S.FEATURES))]
    for f in B.sliding_folds_observed(list(per_year), 3):
        m = B.train_moments(per_year, f, MOMENT_COLS)
        base = math.log1p(m.mean[MOMENT_COLS.index(S.TARGET)])
        for alpha in alphas:
            fit = ridge(m, LOG_TARGET, S.FEATURES, alpha=alpha)
            extras = {"alpha": float(alpha), "intercept": fit.intercept, **{f"coef_{c}": float(b) for c, b in zip(S.FEATURES, fit.coef)}}
            models.append(B.FoldModel(f.test, int(m.n), fit.predictor(), base, extras))
    scored = B.score_folds(rows, S.PERIOD, models, S.FEATURES, S.TARGET, inverse=F.expm1, extra_schema=extra_schema, variant="alpha")
    return scored.filter(F.col("n_test") > 0)


def backtest_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-year sliding ridge (alpha 1) on log1p(share): errors and coefficients per fold."""
    return ridge_errors(_model_frame(spark, tables_dir)).select(
        "test_year", "n_train", "n_test", "rmse", "mae", "intercept", *[f"coef_{c}" for c in S.FEATURES]
    )


ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)


def ridge_alpha_path(spark: SparkSession, tables_dir: str, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Errors of the ridge backtest for a grid of penalties, and which penalty has the smallest mean error.

    A tie goes to the larger alpha, the simpler model.
    """
    errors = ridge_errors(_model_frame(spark, tables_dir), alphas).select("alpha", "test_year", "rmse")
    means = errors.withColumn("mean_rmse", F.avg("rmse").over(Window.partitionBy("alpha")))
    # One window over everything: there are only as many rows as alphas times test years.
    best = F.min(F.struct("mean_rmse", -F.col("alpha"))).over(Window.partitionBy(F.lit(0)))
    return means.withColumn("is_best", F.col("alpha") == -best["col2"])


def error_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ridge fold the gap RMSE - MAE, and the correlation of test year with RMSE over folds."""
    folds = backtest_ridge(spark, tables_dir).select("test_year", "rmse", "mae")
    corr = folds.agg(
        F.count(F.lit(1)).alias("_k"),
        F.try_divide(
            F.regr_sxy("rmse", "test_year"), F.sqrt(F.regr_sxx("rmse", "test_year") * F.regr_syy("rmse", "test_year"))
        ).alias("year_rmse_corr"),
    )
    return folds.crossJoin(F.broadcast(corr)).select(
        "test_year",
        (F.col("rmse") - F.col("mae")).alias("gap"),
        F.when(F.col("_k") >= 2, F.col("year_rmse_corr")).alias("year_rmse_corr"),
    )


CHANGE_TARGET = f"{S.TARGET}_yoy_pct_change"
CHANGE_FEATURES = [f"{c}_yoy_pct_change" for c in S.FEATURES]


def backtest_change_pcr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding three-year PCR on year-on-year changes, screening near-constant features per fold."""
    changes = cut_lineage(period_change(current_panel(spark, tables_dir), S.ENTITY, S.PERIOD, [S.TARGET, *S.FEATURES]), "changes")
    cols = [*CHANGE_FEATURES, CHANGE_TARGET]
    per_year = grouped_moments(changes, cols, by=S.PERIOD)
    folds = B.sliding_folds_calendar(list(per_year), 3)
    fold_years = spark.createDataFrame(
        [(f.test, y) for f in folds for y in f.train], "test_year int, year int"
    )
    screened = near_zero_variance_by(changes, CHANGE_FEATURES, fold_years, S.PERIOD).collect()
    flagged = {(r["test_year"], r["measure"]) for r in screened if r["nzv"]}
    models = []
    for f in folds:
        m = B.train_moments(per_year, f, cols)
        kept = [c for c in CHANGE_FEATURES if (f.test, c) not in flagged]
        k = min(3, len(kept), int(m.n) - 1)
        predictor = None
        if k >= 1:
            sub = m
            predictor = pcr(sub, CHANGE_TARGET, kept, k).predictor()
        base = float(m.mean[cols.index(CHANGE_TARGET)]) if m.n > 0 else None
        models.append(B.FoldModel(f.test, int(m.n), predictor, base, {"n_features": len(kept)}))
    scored = B.score_folds(
        changes, S.PERIOD, models, CHANGE_FEATURES, CHANGE_TARGET, extra_schema=[("n_features", T.IntegerType())]
    )
    return scored.select(
        F.col("test_year").alias("predicted_year"), "n_features", F.col("rmse").alias("model_rmse"), "baseline_rmse"
    )


def ridge_before(rows: DataFrame, test_year: int) -> LinearPredictor | None:
    """The ridge backtest's model for one test year, which need not have rows itself; None if fewer than three years precede it."""
    per_year = _per_year(rows.where(F.col(S.PERIOD) < test_year), MOMENT_COLS)
    for fold in B.sliding_folds_observed([*per_year, test_year], 3):
        if fold.test == test_year:
            return ridge(B.train_moments(per_year, fold, MOMENT_COLS), LOG_TARGET, S.FEATURES).predictor()
    return None


def score_deliveries(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Train the ridge model on the years before ``year``, save it, then score that year's deliveries from a stream, each once."""
    folder = run_folder(spark, "score_deliveries")
    model, scores = os.path.join(folder, "model"), os.path.join(folder, "scores")
    save_model(spark, ridge_before(_model_frame(spark, tables_dir), year), model)
    # The glob pattern lets the stream watch a single file as well as a folder.
    source = table_path(tables_dir, "adoption_panel") + "*"
    start_scoring(spark, source, model, scores, os.path.join(folder, "checkpoint"), year).awaitTermination()
    return read_scores(spark, scores)
