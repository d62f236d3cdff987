"""Graph operators: connected components and PageRank as iterated joins.

Both iterate DataFrame joins and aggregations; each iteration's result is
checkpointed to the shared checkpoint folder, which cuts the lineage so the
plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmart.session import checkpoint_root


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Connected components of ``node`` values linked through shared ``via`` values.

    Two nodes are linked when they share a ``via`` value, directly or through
    chains.  The graph is kept bipartite (node - via edges), so a ``via``
    value shared by many nodes costs one edge per node, never all pairs.
    Each round gives every ``via`` value the smallest label of its nodes and
    every node the smallest label of its ``via`` values (both aggregations
    fold hot keys before the shuffle), until no label changes.

    Returns (node, component) where component is the smallest node in it.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct().checkpoint()
    labels = links.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        via_labels = links.join(labels, "n").groupBy("v").agg(F.min("label").alias("via_label"))
        proposed = links.join(via_labels, "v").groupBy("n").agg(F.min("via_label").alias("proposed"))
        updated = (
            labels.join(proposed, "n", "left")
            .select("n", F.least("label", F.coalesce("proposed", "label")).alias("label"), F.col("label").alias("_old"))
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.select("n", "label")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
             doublings: int = 10) -> DataFrame:
    """PageRank scores over a weighted directed graph, summing to 1.

    Solves p = (1 - d)/N + d * (sum over u->v of p(u) w(u,v)/out(u) + D/N),
    D being the score on nodes without out-edges.  The right-hand side is a
    common constant plus d * M^T p, so p is proportional to
    x = (I - d M^T)^-1 * 1; x is summed as a Neumann series by doubling
    (S <- S + A^k S, A^k <- A^k A^k), which after ``doublings`` rounds covers
    2^doublings terms (error below d^(2^doublings)).  Nodes are every vertex in
    ``edges``; the transition matrix has at most one entry per edge pair.

    Returns (node, score).
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct().checkpoint()
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    # A = d * M^T: row v, column u.
    power = (
        e.join(out, "u").groupBy(F.col("v").alias("i"), F.col("u").alias("j"))
        .agg((F.lit(damping) * F.sum(F.col("w") / F.col("out"))).alias("a"))
        .checkpoint()
    )
    series = nodes.select(F.col("node").alias("i"), F.lit(1.0).alias("x")).checkpoint()
    for _ in range(doublings):
        step = (
            power.join(series.withColumnRenamed("i", "j"), "j")
            .groupBy("i").agg(F.sum(F.col("a") * F.col("x")).alias("x"))
        )
        series = series.unionByName(step).groupBy("i").agg(F.sum("x").alias("x")).checkpoint()
        left = power.select("i", F.col("j").alias("k"), F.col("a").alias("a1"))
        right = power.select(F.col("i").alias("k"), "j", F.col("a").alias("a2"))
        power = left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("a1") * F.col("a2")).alias("a")).checkpoint()
    # One row per node: the normalising sum runs over a small vector.
    total = F.sum("x").over(Window.partitionBy())
    return series.select(F.col("i").alias("node"), (F.col("x") / total).alias("score"))
