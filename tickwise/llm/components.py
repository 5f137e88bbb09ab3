"""Connected components of a graph held in a table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller and own) neighbours to the least node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger else both.where(F.col("b") < F.col("a"))
    least = side.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = side.join(least, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select("b", "least")
    else:
        moved = joined.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    return moved.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it's connected to, for every node with an edge (a, b) to another one.

    Alternates two steps that pull neighbours together until only stars are left. The number of
    rounds grows with the logarithm of the longest path. Each round is checkpointed.
    """
    edges = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    state = None
    while True:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
