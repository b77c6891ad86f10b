"""Connected components of a graph, by passing on smallest neighbours.

Each round points every vertex at the smallest vertex it knows of (first among its
larger neighbours, then among its smaller ones).  Long chains shorten by half or more
per round, and a vertex with very many neighbours is aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from daily_events.llm.work import settled


def _pointed(edges: DataFrame, larger: bool) -> DataFrame:
    """For every vertex ``a``, edges to its smallest neighbour from those on one side of it."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    side = F.col("b") > F.col("a") if larger else F.lit(True)
    moved = edges.filter(side).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest vertex (root) that each vertex reaches.

    ``edges`` has two columns of ids, which may repeat, loop or point either way.
    Returns (vertex, root) for every vertex with an edge to another, roots excepted.
    """
    spark = edges.sparkSession
    first, second = edges.columns
    now = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).filter("a != b")
    seen = None
    while True:
        now = settled(spark, _pointed(_pointed(now, larger=True), larger=False), "components")
        # Two sums over the edges tell whether the round changed any.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        seen = state
