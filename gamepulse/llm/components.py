"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.storage import stored


def _to_lowest(links: DataFrame) -> DataFrame:
    """Each node of column a with the lowest node it is linked with, itself included."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node named in ``links`` (columns a and b, long).

    ``component`` is the lowest node that links reach. Each round hangs every
    node's neighbours under the lowest one; the rounds end when the links no
    longer change, after a number that grows with the logarithm of the longest
    chain. Links are small rows and are never gathered per node.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        up = both.join(_to_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.where("a <> b").distinct()
        down = up.join(_to_lowest(up), "a")
        down = (down.select("a", F.col("low").alias("b"))
                .union(down.select(F.col("b").alias("a"), F.col("low").alias("b")))
                .where("a <> b").distinct())
        links = stored(down, "links")
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b")).distinct()
