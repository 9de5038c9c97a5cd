"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import save


def _star(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it, first
    among larger and then among smaller neighbours.  Both steps keep the number
    of edges and never bring a node's neighbours together in one task."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where("a > b").distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    joined = large.join(least, "a")
    return (joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has long columns a and b.  Returns (node, component) for every
    node with an edge to another; a component is named by its smallest node.
    The number of steps grows with the logarithm of the graph."""
    edges = save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                 "edges")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        edges = save(_star(edges), "edges")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
