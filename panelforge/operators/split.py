"""Exact-size random splits that repeat across runs and partitionings.

``randomSplit`` and ``sampleBy`` give sizes that are only right on average
and depend on partitioning.  Here each row gets a keyed hash draw of (seed,
row id); rows are numbered in draw order (``add_positions``, spread over many
tasks) and the first floor(ratio * n) of each stratum train.  The size is
computed in decimals so that e.g. 0.7 * 90 is 63, not 62.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import keyed_draw
from panelforge.operators.ranking import add_positions


def _quota(n: str, ratio: float):
    return F.floor(F.col(n).cast("decimal(38,0)") * F.lit(Decimal(str(ratio)))).cast("long")


def random_split(df: DataFrame, key: str, ratio: float = 0.8, seed: int = 123) -> DataFrame:
    """(key, split): exactly floor(ratio * n) rows 'train', the rest 'test'."""
    drawn = df.select(key, keyed_draw(seed, F.col(key)).alias("_draw"))
    total = drawn.agg(F.count(F.lit(1)).alias("_n"))
    ranked = add_positions(drawn, [], ["_draw", key], name="_pos")
    return ranked.crossJoin(F.broadcast(total)).select(
        key, F.when(F.col("_pos") <= _quota("_n", ratio), F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def stratified_split(df: DataFrame, by: str, key: str, ratio: float = 0.7, seed: int = 123) -> DataFrame:
    """(key, by, split): floor(ratio * m) rows of each stratum of m rows train."""
    drawn = df.select(key, by, keyed_draw(seed, F.col(key)).alias("_draw"))
    sizes = drawn.groupBy(by).agg(F.count(F.lit(1)).alias("_m"))
    ranked = add_positions(drawn, [by], ["_draw", key], name="_pos", few_groups=False)
    return ranked.join(sizes, by).select(
        key, by, F.when(F.col("_pos") <= _quota("_m", ratio), F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def with_split(df: DataFrame, by: str, key: str, ratio: float = 0.7, seed: int = 123) -> DataFrame:
    """The rows with the ``split`` that ``stratified_split`` gives them, for strata of few rows: one shuffle by stratum does it all."""
    stratum = Window.partitionBy(by)
    ranked = df.withColumn("_draw", keyed_draw(seed, F.col(key))).select("*", F.count(F.lit(1)).over(stratum).alias("_m"), F.row_number().over(stratum.orderBy("_draw", key)).alias("_pos"))
    return ranked.select(*df.columns, F.when(F.col("_pos") <= _quota("_m", ratio), F.lit("train")).otherwise(F.lit("test")).alias("split"))
