"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paceline.llm.stored import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the lowest b of its a, as column `low`."""
    return links.join(stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest"), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root), root being its smallest node.

    `links` has columns a and b of one orderable type; direction, repeats,
    self-links and null ends don't matter. Each pass hangs the larger
    neighbours of every node, then the smaller ones, on its lowest neighbour,
    which flattens any graph to stars in a few passes (their number grows with
    the logarithm of its size).
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    state = None
    while True:
        both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "both")
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = stored(large.distinct(), "large")
        small = _lowest(large)
        links = small.select("a", F.col("low").alias("b")).unionByName(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = stored(links.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
