"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.tables import saved


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node, component``: each linked node with the smallest node it can reach.

    ``links`` has two long columns ``a, b``. Each round hangs the larger
    neighbours of every node on its smallest neighbour, then the smaller ones,
    until nothing changes; the rounds grow with the logarithm of the longest
    chain. Links are never gathered by node, so a hub of any size is fine.
    Nodes without a link to another node are not returned.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    before = None
    while (state := tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least_neighbour(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
