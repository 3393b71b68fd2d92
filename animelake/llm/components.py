"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from animelake.llm.storage import stored


def _with_least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Edges with the least neighbour of ``node`` beside each of them."""
    least = edges.groupBy(node).agg(F.min(other).alias("least"))
    return edges.join(least, node)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = _with_least(both, "high", "low").withColumn("least", F.least("least", "high"))
    return around.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    around = _with_least(edges, "high", "low")
    moved = around.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(around.select("high", F.col("least").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label each node of an edge table with the least node that it is connected to.

    Alternating large-star and small-star steps pull every component into a
    star around its least node.  A node's neighbours are never gathered: each
    step takes a grouped minimum and joins it back, and adaptive execution
    splits the join partitions of hubs.  Edges with a null end and loops are
    ignored, so isolated nodes are absent from the result.

    Returns ``node`` and ``component``, one row per node with at least one edge.
    """
    linked = edges.where(F.col(a) != F.col(b))
    edges = stored(linked.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "components")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
