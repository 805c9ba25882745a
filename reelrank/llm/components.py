"""Connected components of a graph held as edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.frames import keep


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``edges`` (``a``, ``b``).

    Each round links the neighbours of every node to the smallest of them, so
    paths shrink by a constant factor and no step gathers a component.  Self
    links and repeated edges are harmless; without edges there are no rows.
    """
    stars = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "components")
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        new = keep(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")
        # Stars are stable once every node has one centre and no centre has one itself.
        ends = new.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            new.select("b", F.lit(0), F.lit(1)))
        counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if counts.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            return (new.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(new.select("b", "b").distinct()))
        stars = new
