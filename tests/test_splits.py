"""Exact-size random splits: sizes, disjointness and repeatability."""

from __future__ import annotations

from panelforge.operators.split import random_split, stratified_split, with_split


def _panel(spark):
    rows = [(i, f"z{i % 7}") for i in range(1, 201)] + [(500, "single")]
    return spark.createDataFrame(rows, "k long, zone string")


def test_random_split_has_exact_size_and_repeats(spark):
    df = _panel(spark)
    out = random_split(df, "k", 0.8, 123).toPandas()
    assert len(out) == 201 and out["k"].is_unique
    assert (out["split"] == "train").sum() == 160
    again = random_split(df.repartition(5), "k", 0.8, 123).toPandas().set_index("k")["split"]
    assert (out.set_index("k")["split"] == again.loc[out["k"]].values).all()
    other = random_split(df, "k", 0.8, 124).toPandas().set_index("k")["split"]
    assert (other.loc[out["k"]].values != out["split"].values).any()


def test_stratified_split_takes_floor_of_each_zone(spark):
    df = _panel(spark)
    out = stratified_split(df, "zone", "k", 0.7, 123).toPandas()
    sizes = out.groupby("zone").size()
    train = out[out["split"] == "train"].groupby("zone").size().reindex(sizes.index, fill_value=0)
    for zone, m in sizes.items():
        assert train[zone] == int(m * 7) // 10
    assert train["single"] == 0


def test_split_sizes_on_real_tables(spark, data_dir):
    import os

    from panelforge.sources.panel import current_panel

    panel = current_panel(spark, os.path.join(data_dir, "sf0.01"))
    n = panel.count()
    out = random_split(panel, "index_id", 0.8, 123)
    assert out.count() == n and out.select("index_id").distinct().count() == n
    assert out.filter("split = 'train'").count() == (8 * n) // 10
    strat = stratified_split(panel, "zone", "index_id", 0.7, 123).toPandas()
    sizes = strat.groupby("zone").size()
    train = strat[strat["split"] == "train"].groupby("zone").size().reindex(sizes.index, fill_value=0)
    assert all(train[z] == (7 * m) // 10 for z, m in sizes.items())


def test_split_beside_the_rows_equals_the_split_by_positions(spark):
    df = spark.createDataFrame([(k, f"z{k % 6}") for k in range(100)], "k int, zone string")
    beside = with_split(df, "zone", "k", 0.7, 123)
    assert sorted(beside.select("k", "split").collect()) == sorted(stratified_split(df, "zone", "k", 0.7, 123).select("k", "split").collect())
