"""Stream scores against a ridge fit in NumPy, whatever the batches and stops."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from panelforge import schema as S
from panelforge.jobs.backtests import score_deliveries
from panelforge.plans.linear import LinearPredictor
from panelforge.sources.panel import current_panel
from panelforge.streaming.scoring import load_model, read_scores, save_model, start_scoring


def expected_scores(spark, folder):
    panel = current_panel(spark, folder).toPandas().dropna(subset=[S.TARGET, *S.FEATURES])
    train = panel[panel.year.isin(sorted(panel.year[panel.year < 2023].unique())[-3:])]
    mean, sd = train[S.FEATURES].mean(), train[S.FEATURES].std(ddof=0)
    z, y = ((train[S.FEATURES] - mean) / sd).to_numpy(), np.log1p(train[S.TARGET])
    slopes = np.linalg.solve(z.T @ z + np.eye(len(S.FEATURES)), z.T @ (y - y.mean()))
    rows = spark.read.parquet(os.path.join(folder, "adoption_panel.parquet")).where("year = 2023").toPandas()
    rows = rows.drop_duplicates([S.ROW_ID, S.STAMP])
    rows["predicted_share"] = np.expm1((rows[S.FEATURES] - mean) / sd @ slopes + y.mean())
    return rows[[S.ROW_ID, S.STAMP, S.ENTITY, S.TARGET, "predicted_share"]]


def test_every_delivery_is_scored_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(score_deliveries(spark, folder).toPandas(), expected_scores(spark, folder))


def test_a_stop_between_batches_and_late_repeats_change_nothing(spark, odd_dir, tmp_path):
    table, incoming = pq.read_table(os.path.join(odd_dir, "adoption_panel.parquet")), tmp_path / "incoming"
    incoming.mkdir()
    model = LinearPredictor(0.1, dict.fromkeys(S.FEATURES, 1e-6))
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model

    def score():
        paths = [str(tmp_path / name) for name in ("model", "scores", "checkpoint")]
        start_scoring(spark, str(incoming), *paths, 2023, max_files_per_trigger=1).awaitTermination()
        return read_scores(spark, paths[1]).toPandas()

    half = table.num_rows // 2
    pq.write_table(table.slice(half), incoming / "first.parquet")
    first = score()
    pq.write_table(table.slice(0, half), incoming / "second.parquet")
    shutil.copy(incoming / "first.parquet", incoming / "again.parquet")
    both = score()
    keys = table.to_pandas().query("year == 2023")[[S.ROW_ID, S.STAMP]].drop_duplicates()
    assert 0 < len(first) < len(both) == len(keys) == len(both.drop_duplicates([S.ROW_ID, S.STAMP]))


def test_without_a_model_or_a_feature_there_is_no_prediction(spark, small_dir, tmp_path):
    save_model(spark, None, str(tmp_path / "none"))
    assert load_model(spark, str(tmp_path / "none")) is None
    # A feature of weight zero must still be present.
    save_model(spark, LinearPredictor(0.5, dict.fromkeys(S.FEATURES, 0.0)), str(tmp_path / "flat"))
    for name, complete in (("none", False), ("flat", True)):
        paths = [str(tmp_path / f"{name}-{part}") for part in ("scores", "checkpoint")]
        start_scoring(spark, os.path.join(small_dir, "adoption_panel.parquet*"), str(tmp_path / name), *paths, 2023).awaitTermination()
        scores = read_scores(spark, paths[0]).toPandas().predicted_share.dropna()
        assert (len(scores) > 0) == complete and list(scores.unique()) == [pytest.approx(np.expm1(0.5))] * complete
