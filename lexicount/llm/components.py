"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.common import stored


def _to_smallest(links: DataFrame, include_self: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest node among them and ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if include_self:
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a > b")


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has two node columns ``a, b`` (long); direction, repeats and
    self-links do not matter, and nodes without links are not in the result.
    Alternates the "large star" and "small star" steps of Kiveris et al.
    (2014), which end in one star per component after a number of steps that
    grows with the logarithm of the nodes. Each step is written to the shared
    checkpoint folder.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: only neighbours greater than the node move.
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = now.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a")
        large = large.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        now = stored(_to_smallest(large, include_self=True).distinct())
