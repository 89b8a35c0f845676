"""Connected components of rows that share identifiers, for chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources import checkpointed


def components(members: DataFrame, node: str, shared: str) -> DataFrame:
    """(node, root): each node's smallest node among those it is joined with through shared values.

    Every value first ties its nodes to the smallest of them, one edge each, so a value that very
    many nodes share costs as many rows as it has. Then each node passes the smallest node it knows
    to its larger neighbours, and afterwards takes it itself, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.
    """
    hubs = members.groupBy(shared).agg(F.min(node).alias("low"))
    edges = members.join(hubs, shared).select(F.col(node).alias("high"), "low").where("high <> low").distinct()
    edges, before = checkpointed(edges), None
    while (state := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()) != before:
        before = state
        # Larger neighbours move to the smallest node that theirs knows.
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("root"))
        moved = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        moved = checkpointed(moved)
        # Then a node's smaller neighbours move to the smallest one.
        least = moved.groupBy("high").agg(F.min("low").alias("root"))
        kept = least.select("high", F.col("root").alias("low"))
        tied = moved.join(least, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = checkpointed(kept.unionByName(tied).distinct())
    roots = edges.select(F.col("high").alias(node), F.col("low").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias(node), "root").distinct())
