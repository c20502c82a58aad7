"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlife.llm.tables import store


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_lowest(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Link every ``b`` of ``pairs`` to the lowest node among ``a`` and its neighbours in ``edges``."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = pairs.join(lowest, "a").select(F.col("low").alias("a"), "b")
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (``a, b``); a component is named by its lowest node.

    Large and small stars are built in turn: neighbours above a node, then those below it, are
    linked to its lowest neighbour, until every edge leads to the lowest node of its component.
    Each turn is written, so a lost executor never repeats earlier turns. Edges from a node to
    itself are ignored; no edges give no rows.
    """
    edges = store(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    mark = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (now := tuple(edges.agg(*mark).first())) != before:
        before = now
        around = _both_ways(edges)
        edges = store(_to_lowest(around, around.where("b > a")), "edges")
        # here a < b: the upper end sees its lower neighbours and itself
        below = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        itself = below.select("a", F.col("a").alias("b")).distinct()
        edges = store(_to_lowest(below, below.union(itself)), "edges")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
