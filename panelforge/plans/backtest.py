"""Fold tables and linear backtests that fit every fold from one pass.

A backtest trains on some years and tests on a later one.  Rather than
re-reading the rows for each fold, the rows are aggregated once into
per-period moments; each fold's training moments are merged on the driver
(periods x p^2 numbers), fitted, and the fitted coefficients of all folds go
into one small table.  Test rows are scored against it in a single broadcast
join and one grouped aggregation, so the number of Spark jobs does not grow
with the number of folds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.plans.linear import LinearPredictor
from panelforge.plans.moments import Moments, merge_all


@dataclass(frozen=True)
class Fold:
    test: int
    train: tuple[int, ...]


def expanding_folds(years: list[int], first: int | None = None, last: int | None = None) -> list[Fold]:
    """Each present year in [first, last] with an earlier present year tests; all earlier years train."""
    ys = sorted(set(years))
    out = []
    for t in ys:
        if (first is not None and t < first) or (last is not None and t > last):
            continue
        train = tuple(y for y in ys if y < t)
        if train:
            out.append(Fold(t, train))
    return out


def sliding_folds_observed(years: list[int], size: int) -> list[Fold]:
    """A year tests when ``size`` present years precede it; the latest ``size`` of them train."""
    ys = sorted(set(years))
    return [Fold(t, tuple(ys[i - size: i])) for i, t in enumerate(ys) if i >= size]


def sliding_folds_calendar(years: list[int], size: int, first: int | None = None, last: int | None = None) -> list[Fold]:
    """A present year t tests on the present calendar years t - size .. t - 1; it needs at least one."""
    ys = sorted(set(years))
    present = set(ys)
    out = []
    for t in ys:
        if (first is not None and t < first) or (last is not None and t > last):
            continue
        train = tuple(y for y in range(t - size, t) if y in present)
        if train:
            out.append(Fold(t, train))
    return out


def fold_table(spark: SparkSession, folds: list[Fold], counts: dict) -> DataFrame:
    rows = []
    for f in folds:
        for y in f.train:
            rows.append((f.test, y, "train", int(counts.get(y, 0))))
        rows.append((f.test, f.test, "test", int(counts.get(f.test, 0))))
    schema = T.StructType(
        [
            T.StructField("test_year", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("role", T.StringType()),
            T.StructField("n_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def train_moments(per_period: dict, fold: Fold, cols: list[str]) -> Moments:
    return merge_all([per_period[y] for y in fold.train if y in per_period], cols)


@dataclass(frozen=True)
class FoldModel:
    test: int
    n_train: int
    predictor: LinearPredictor | None
    baseline: float | None
    extras: dict


def score_folds(
    rows: DataFrame,
    period: str,
    models: list[FoldModel],
    terms: list[str],
    actual: str,
    inverse: Callable | None = None,
    extra_schema: list[tuple[str, T.DataType]] | None = None,
    variant: str | None = None,
) -> DataFrame:
    """Score each fold's test rows with its model and baseline in one pass.

    Returns one row per fold: test_year, n_train, n_test, rmse, mae,
    baseline_rmse, plus the fold's ``extras`` columns.  ``inverse`` maps a
    prediction Column back to the scale of ``actual`` (e.g. expm1).  Several
    models may test on the same year if the extra named ``variant`` tells
    them apart.
    """
    keys = ["test_year", variant] if variant else ["test_year"]
    spark = rows.sparkSession
    extra_schema = extra_schema or []
    fields = [
        T.StructField("test_year", T.IntegerType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("_has_model", T.BooleanType()),
        T.StructField("_b0", T.DoubleType()),
        T.StructField("_base", T.DoubleType()),
    ]
    fields += [T.StructField(f"_b_{i}", T.DoubleType()) for i in range(len(terms))]
    fields += [T.StructField(name, dtype) for name, dtype in extra_schema]
    data = []
    for m in models:
        has = m.predictor is not None
        b0 = m.predictor.intercept if has else None
        bs = [float(m.predictor.coefs.get(t, 0.0)) if has else None for t in terms]
        data.append(
            (m.test, int(m.n_train), has, b0, m.baseline, *bs, *[m.extras.get(name) for name, _ in extra_schema])
        )
    coefs = spark.createDataFrame(data, T.StructType(fields))
    pred = F.col("_b0")
    for i, t in enumerate(terms):
        pred = pred + F.col(f"_b_{i}") * F.col(t)
    if inverse is not None:
        pred = inverse(pred)
    base = F.col("_base")
    if inverse is not None:
        base = inverse(base)
    scored = (
        rows.select(F.col(period).alias("test_year"), actual, *terms)
        .join(F.broadcast(coefs.select(*keys, "_has_model", "_b0", "_base", *[f"_b_{i}" for i in range(len(terms))])), "test_year")
        .withColumn("_e", F.when(F.col("_has_model"), F.col(actual) - pred))
        .withColumn("_eb", F.col(actual) - base)
    )
    metrics = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.avg(F.abs(F.col("_e"))).alias("mae"),
        F.sqrt(F.avg(F.col("_eb") * F.col("_eb"))).alias("baseline_rmse"),
        F.stddev_samp(actual).alias("target_sd"),
    )
    keep = ["test_year", "n_train"] + [name for name, _ in extra_schema]
    return coefs.select(*keep).join(metrics, keys, "left").withColumn("n_test", F.coalesce("n_test", F.lit(0)))
