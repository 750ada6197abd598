"""Connected components of a graph too large for one machine, by alternating large-star and small-star.

A large-star step links every larger neighbour of a node to the smallest node around it, a
small-star step does so for the smaller neighbours. Components stay as they are while
their trees get flatter; when nothing changes, every node hangs on its component's smallest
node. Both steps are a grouped minimum and a join, so no neighbourhood is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.session import cut_lineage


def _star(pairs: DataFrame, keep_own: bool) -> DataFrame:
    """Link the b of (a, b) to the smallest node around a; ``keep_own`` links a, too."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    linked = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep_own:
        linked = linked.unionByName(least.select("a", F.col("m").alias("b")))
    return linked.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: longs, in any order); root is its component's smallest node."""
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        edges = cut_lineage(_star(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), keep_own=True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
