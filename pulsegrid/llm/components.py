"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node reachable.

    Alternates two steps that turn the graph into stars around the smallest
    nodes, after Kiveris et al., "Connected Components in MapReduce and
    Beyond". Each step keeps at most as many links as it got, so the work per
    pass stays in proportion to the links; passes grow with the logarithm of
    the longest path. Every pass is written to the shared folder. No join is broadcast,
    so the links never gather in Spark's driver.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    stars = materialize(links.where("a <> b").select(high, low).distinct(), "stars")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
        before = now
        # Every larger neighbour of a node is tied to the node's smallest neighbour.
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.join(least.hint("merge"), "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct()
        # Then a node and its smaller neighbours are all tied to the smallest of them.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least.hint("merge"), "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        small = small.unionByName(least.select("node", F.col("least").alias("root")))
        stars = materialize(small.distinct(), "stars")
