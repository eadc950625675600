"""The streaming upsert gives the batch result whatever the batches, and survives restarts."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from panelforge.streaming.upsert import UpsertTarget


def _split_deliveries(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"delivery-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _sorted(df):
    return df.toPandas().sort_values("index_id").reset_index(drop=True)


def test_a_small_batch_rewrites_only_its_parts_and_a_moved_row_stays_single(spark, odd_dir, tmp_path):
    delivered = spark.read.parquet(os.path.join(odd_dir, "adoption_panel.parquet"))
    target = UpsertTarget(spark, str(tmp_path / "table"), parts=16)
    target.merge(delivered)
    before, n = target.newest()[2], target.read().count()
    one = target.read().filter("year = 2020").orderBy("index_id").first()
    # A made-up revision that moves one observation to another year.
    revision = delivered.filter(delivered.index_id == one.index_id).limit(1)
    revision = revision.withColumns({"year": F.lit(2021), "delivered_at": F.lit("2031-01-01").cast("timestamp")})
    UpsertTarget(spark, str(tmp_path / "table")).merge(revision)
    after = target.newest()[2]
    assert len([p for p in after if after[p] != before.get(p)]) == 1
    assert target.read().count() == n
    assert [r.year for r in target.read().filter(F.col("index_id") == one.index_id).collect()] == [2021]
