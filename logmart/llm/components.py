"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmart.llm.tables import stored


def _relinked(edges: DataFrame, outward: bool) -> DataFrame:
    """One star step: link neighbours to the smallest node seen from each node.

    Outward links only larger neighbours, inward the node and its smaller ones.
    """
    if outward:
        seen = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = seen.join(lowest, "a")
    if outward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node reachable from it.

    ``edges`` has long columns ``a`` and ``b``; repeated links, links given both
    ways, links to itself and null ends are allowed (the last two link nothing).
    Returns ``node, component``.  Alternating outward and inward stars halve the
    distance to the smallest node in every pass, so the number of passes follows
    the logarithm of the longest chain; it ends when a pass changes nothing.
    """
    current = stored(edges.where("a != b").select("a", "b").distinct(), "links")
    mark = None
    while True:
        new_mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_mark == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        mark = new_mark
        current = stored(_relinked(_relinked(current, True), False), "stars")
