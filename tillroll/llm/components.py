"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the smallest node it is connected with.

    Every round links each node's neighbours with its smallest neighbour, first the larger
    ones, then the smaller ones, until nothing changes. The number of edges never grows, and
    a node with very many edges only adds to counts and minima. The result reads what
    ``scratch`` holds.
    """
    edges = scratch.stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        larger = scratch.stored(larger.where("a <> b"))
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        renewed = scratch.stored(smaller.where("a <> b").distinct())
        same = renewed.count() == edges.count() and renewed.exceptAll(edges).isEmpty()
        scratch.drop(edges, larger)
        edges = renewed
        if same:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
