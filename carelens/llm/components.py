"""Connected components of a graph held as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) for every node of ``edges`` (columns a and b).

    Alternates two steps until nothing changes: every larger neighbour of a
    node moves to the smallest node around it, then every smaller one does.
    Only minima are gathered by node, so a node with many edges stays cheap.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first())) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.union(low).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
