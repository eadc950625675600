"""Row positions in a sort order, without funnelling a group through one task.

``row_number()`` over a window puts each window partition in a single task,
so one large group (a year holding an eighth of the panel, or a whole table
when there is no grouping) would be sorted by one core.  ``add_positions``
instead range-partitions the rows by (group, order) across many tasks, sorts
each task's slice, and numbers rows from per-slice counts:

1. range-partition and sort; ``monotonically_increasing_id`` then counts rows
   inside each slice in sort order.  The sliced rows are written once (below
   the checkpoint folder) and read back: slice boundaries come from sampling,
   so two separate evaluations could slice differently, and steps 2 and 4
   must see the very same slices;
2. aggregate (slice, group) -> first id and row count, a table with at most
   slices + groups rows;
3. a running sum over that small table gives each slice's offset in its group;
4. join the offsets back and add them to the in-slice number.

The order columns must end in a unique key so that positions are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.config import cut_lineage


def add_positions(
    df: DataFrame,
    by: list[str],
    order: Sequence[str | Column],
    name: str = "pos",
    slices: int | None = None,
    few_groups: bool = True,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group.

    With ``total``, the name of a numeric column, ``running`` is added as well:
    the sum of that column over the row and all rows before it in its group.

    ``few_groups`` says the number of distinct ``by`` values is bounded (years,
    measures, no grouping at all), so the offset table may be broadcast; with
    many groups it is joined by key and adaptive execution picks the strategy.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, *order]
    sliced = cut_lineage(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id()),
        "positions",
    )
    sums = [F.sum(total).alias("_sum")] if total else []
    counts = sliced.groupBy("_slice", *by).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"), *sums)
    if by:
        running = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    else:
        running = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    if total:
        offsets = offsets.withColumn("_before", F.coalesce(F.sum("_sum").over(running), F.lit(0))).drop("_sum")
    if few_groups:
        offsets = F.broadcast(offsets)
    joined = sliced.join(offsets, on=["_slice", *by], how="inner")
    if total:
        inside = Window.partitionBy("_slice", *by).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
        joined = joined.withColumn("running", F.col("_before") + F.coalesce(F.sum(total).over(inside), F.lit(0))).drop("_before")
    return joined.withColumn(name, F.col("_seq") - F.col("_first") + F.col("_offset") + F.lit(1)).drop(
        "_slice", "_seq", "_first", "_offset"
    )
