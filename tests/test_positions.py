"""Distributed positions and exact quantiles against a plain sort."""

from __future__ import annotations

import numpy as np
from panelforge.operators.ranking import add_positions


def test_positions_follow_sort_order_within_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v), i) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 20, 500)))]
    df = spark.createDataFrame(rows, "g int, v double, k long")
    out = add_positions(df, ["g"], ["v", "k"], name="pos").toPandas()
    for g, part in out.groupby("g"):
        expected = part.sort_values(["v", "k"]).reset_index(drop=True)
        assert expected["pos"].tolist() == list(range(1, len(part) + 1))
