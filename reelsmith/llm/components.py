"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(edges: DataFrame) -> DataFrame:
    """One large-star step and one small-star step: hang nodes below smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return small.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is the smallest node reachable.

    ``edges`` has two columns of one orderable type, in any direction; loops and
    rows with a null are ignored, repeated edges count once.  Alternating star
    steps end after a number of steps that grows with the logarithm of the
    longest path.  Neighbourhoods are reduced to their minimum by aggregation and
    joined back, so no task holds the neighbours of a hub.  Every step is
    checkpointed, which keeps the plan short and survives lost executors.
    """
    left, right = edges.columns
    edges = edges.select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct()
    seen = None
    edges = edges.checkpoint()
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select("b", "b").distinct().toDF("node", "component"))
        seen = state
        edges = _hook(edges).checkpoint()
