"""Approximate reports: sketches that trade a bounded error for one pass and
small, mergeable per-task state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.plans.jobs import warehouse
from logmart.plans.pageviews import _visitors_by_topic

QUANTILES = [0.5, 0.9, 0.99]


def approx_daily_unique_visitors(spark: SparkSession, source: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per date (1% relative standard error)."""
    clean = warehouse(spark, source, "approx_daily_unique_visitors").clean()
    known = F.when(F.col("sessionid") != "-", F.col("sessionid"))
    return clean.groupBy("date").agg(F.approx_count_distinct(known, 0.01).cast("double").alias("visitors_est"))


def approx_unique_visitors_by_topic(spark: SparkSession, source: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per site section label."""
    wh = warehouse(spark, source, "approx_unique_visitors_by_topic")
    return _visitors_by_topic(wh, exact=False).withColumnRenamed("_v", "visitors_est")


def approx_visit_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Median, 90th and 99th percentile of visit duration (rank error about 0.01% of visits)."""
    visits = warehouse(spark, source, "approx_visit_duration_quantiles").visits()
    q = visits.agg(F.percentile_approx("duration_ms", QUANTILES, 10000).alias("q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), F.col("q").alias("d"))).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.d").cast("bigint").alias("duration_ms"))


def approx_top_paths(spark: SparkSession, source: str, k: int = 20, tracked: int = 10000) -> DataFrame:
    """The ``k`` most requested paths of clean hits with estimated counts.

    Uses a frequent-items sketch; each task keeps at most ``tracked`` counters,
    and sketches merge across tasks, so heavy paths are found without a full
    group-by over every distinct path.
    """
    clean = warehouse(spark, source, "approx_top_paths").clean()
    paths = clean.where(F.col("path").isNotNull())
    top = paths.agg(F.call_function("approx_top_k", F.col("path"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("path"), F.col("t.count").cast("bigint").alias("hits_est"))
