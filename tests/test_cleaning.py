"""Cleaning both sides of a split."""

from __future__ import annotations

from panelforge import schema as S
from panelforge.jobs.cleaning import TEST_SIDE, TRAINING_SIDE, _sides_filled_within_zones
from panelforge.operators.split import with_split
from panelforge.sources.panel import current_panel_by_entity


def test_both_sides_share_one_shuffle_of_the_panel(spark, small_dir):
    labelled = with_split(current_panel_by_entity(spark, small_dir), S.ENTITY, S.ROW_ID)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused before it runs
    try:
        sides = _sides_filled_within_zones(labelled, {"train": TRAINING_SIDE, "test": TEST_SIDE}, most_rows=100)
        plan = sides._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") - plan.count("], Exchange hashpartitioning") == 1
