"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkpulse.session import materialize


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties the smaller neighbours of each node, and the node, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties the larger neighbours of each node to the smallest node beside it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (two columns of ids) can reach.

    Returns node and component for every node that can reach a smaller one. Null ends and
    loops are ignored, and direction and repeats don't matter. Edges are rewired towards the
    smallest node, all at once, until every component is a star; no node's edges are ever gathered.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("node", "component")
        before = state
        edges = materialize(_small_star(_large_star(edges)), "edges")
