"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.tables import saved, with_totals


def _with_smallest(edges: DataFrame, rows: int) -> DataFrame:
    """Add to each edge ``m``, the smallest of ``a`` and its neighbours."""
    return with_totals(edges, "a", "b", rows, F.min(F.least("a", "b")).alias("m"))


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for all nodes of the undirected edges ``a, b`` (long, never null).

    Large and small stars take turns: every node links its neighbours to the smallest node it knows, which turns each
    component into one star in a number of rounds that grows with the logarithm of its size. Each round is saved.
    """
    edges, before = saved(edges.select("a", "b").where("a <> b").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _with_smallest(both, 2 * state[0]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        # the node itself takes part in its star, as does each neighbour but the smallest
        small = (_with_smallest(down, 2 * state[0]).select("m", F.explode(F.array("a", "b")).alias("a"))
                 .where("a <> m").select("a", F.col("m").alias("b")).distinct())
        edges = saved(small, "edges")
