"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricle.llm.tables import discard, store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b) of longs; a component is its smallest node.

    Alternates two moves until nothing changes: every node hands its larger neighbours
    to its smallest one, then itself and its smaller neighbours. The number of
    rounds grows with the logarithm of the graph, the number of edges never grows.
    """
    def pairs(e: DataFrame) -> DataFrame:
        return e.where("a != b").distinct()

    def hand_over(e: DataFrame, larger: bool) -> DataFrame:
        near = e if not larger else e.union(e.select("b", "a"))
        # Edges point from the larger node a to the smaller node b.
        least = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = least.withColumn("low", F.least("node", "low"))
        met = near.join(least, F.col("a") == F.col("node"))
        if larger:
            return pairs(met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        return pairs(met.select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .union(least.select("node", "low").toDF("a", "b")))

    def mark(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = store(pairs(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "edges")
    seen = mark(now)
    while True:
        after = store(hand_over(hand_over(now, True), False), "edges")
        if now.take(1):
            discard(now)
        now, before, seen = after, seen, mark(after)
        if seen == before:
            break
    return now.toDF("node", "component").union(now.select("b", "b").distinct())
