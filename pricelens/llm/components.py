"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import written


def _nearest_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("top"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("top").alias("low")).distinct()


def _smaller_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("top"))
    moved = edges.join(least, "high").where("low > top").select(F.col("low").alias("high"), F.col("top").alias("low"))
    return moved.union(least.select("high", F.col("top").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    `edges` has two integer columns `a` and `b`.  Both steps keep the
    components and flatten them; when nothing changes, each node hangs on the
    smallest node of its component.  The rounds grow with the logarithm of a
    component's diameter.
    """
    current = written(
        edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges"
    )
    mark = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        mark, current = now, written(_smaller_star(_nearest_star(current)), "edges")
