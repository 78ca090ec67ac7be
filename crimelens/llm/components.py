"""Connected components of a graph kept in a table.

Each round points every node at its least neighbour (itself included) and
joins the nodes that point at one another, so a star of any size collapses at
once and chains shrink fast. The edges that are left connect the merged nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; nodes with one root are connected."""
    edges = stored(edges.where("a != b").distinct(), "edges")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("b"))
        points = stored(least.select(F.col("a").alias("node"), F.col("b").alias("up")), "points")
        if roots is None:
            roots = points.withColumnRenamed("up", "root")
        else:
            up = points.withColumnRenamed("node", "root")
            roots = stored(roots.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root")), "roots")
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(points.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("up", end)
        edges = stored(ends.where("a != b").select("a", "b").distinct(), "edges")
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
