"""Graph reports: visitor identity groups and section PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.operators.graphs import bipartite_components, pagerank
from logmart.plans.jobs import warehouse
from logmart.plans.visits import section_moves


def visitor_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Visitor tokens grouped by shared client IPs, directly or through chains."""
    wh = warehouse(spark, source, "visitor_identity_groups")
    edges = wh.clean().where(F.col("sessionid") != "-").select("sessionid", "ip")
    groups = bipartite_components(edges, "sessionid", "ip")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        "sessionid", F.col("component").alias("group_id"), "group_size")


def topic_page_rank(spark: SparkSession, source: str) -> DataFrame:
    """PageRank of site sections over moves between different sections within visits."""
    wh = warehouse(spark, source, "topic_page_rank")
    moves = section_moves(wh).where(
        F.col("from_topic").isNotNull() & F.col("to_topic").isNotNull() & (F.col("from_topic") != F.col("to_topic")))
    return pagerank(moves, "from_topic", "to_topic", "transitions").select(
        F.col("node").alias("topic"), "score")
