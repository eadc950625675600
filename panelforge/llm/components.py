"""Connected components of a large graph by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.config import cut_lineage, discard_stage

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``edges`` has long columns ``a`` and ``b``; loops, repeats and either
    direction are fine, rows with a null end are ignored.  Returns ``node``
    and ``component`` for every node with an edge to another node; an empty
    graph gives no rows.

    Each round hangs all neighbours of a node onto the smallest one, first
    those above the node, then those below it, which keeps the components
    and shrinks every tree to a star in a number of rounds that grows with
    the logarithm of the component size.  A round is joins and grouped
    minima only, so no component is ever gathered in one task.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links, "links"), None
    for _ in range(MAX_ROUNDS):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, last = state, links
        links = cut_lineage(_hang_lower(_hang_upper(links)), "links")
        discard_stage(last)
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _hang_upper(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.select(F.col("a").alias("up"), F.col("b").alias("a")).join(lowest, "a").select(F.col("up").alias("a"), F.col("low").alias("b")).distinct()


def _hang_lower(links: DataFrame) -> DataFrame:
    """A node and its neighbours below it are linked to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()
