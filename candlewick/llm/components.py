"""Connected components of a graph whose edges are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate: each links the neighbours of a
    node to the smallest one, on one side of the node at a time. No step gathers a
    node's neighbours. It ends when every node hangs on the smallest of its component.
    """
    current = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(nearest.where("a <> least")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lowest).where("a <> b").distinct()
        current = saved(small, "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
