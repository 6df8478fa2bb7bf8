"""Connected components of links between documents, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of `links` (columns a, b): the smallest node that links lead to.

    Each turn points all neighbours of a node at the smallest of them, first those larger than the node,
    then the others, until nothing changes. The number of turns grows with the logarithm of the largest
    component. Minima are summed up before the shuffle, and a node with very many links only takes part
    in joins, whose large partitions Spark splits.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = stored(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = state
