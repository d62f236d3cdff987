"""Distinct visitors over any range of dates, from one mergeable summary per date and site section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.operators.dimensions import label_dimension
from logmart.plans.jobs import warehouse

# 2^14 registers: a standard error below one percent, in at most 16 KiB per summary.
REGISTERS_LOG2 = 14


def summarize_days(fact: DataFrame, topics: DataFrame, path: str) -> None:
    """Store a visitor sketch per date and section of ``fact`` (``date, topic_id, sessionid``), and one per date for the whole site.

    Only the dates in ``fact`` are written; summaries of other dates stay.  ``topics``
    has ``id, label``; hits without a known section count for the whole site only (topic null).
    """
    visitor = F.when(F.col("sessionid") != "-", F.col("sessionid"))
    hits = fact.select("date", F.col("topic_id").alias("id"), visitor.alias("visitor"))
    sections = hits.join(topics, "id").select("date", F.col("label").alias("topic"), "visitor")
    everyone = hits.select("date", F.lit(None).cast("string").alias("topic"), "visitor")
    sections.union(everyone).groupBy("date", "topic").agg(F.hll_sketch_agg("visitor", REGISTERS_LOG2).alias("visitors")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def active_visitors(spark: SparkSession, path: str, days: int, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """Estimated distinct visitors of the ``days`` days that end on each date, per section and for the whole site (topic null).

    Reads only stored summaries, and of those only the dates that count.  Without bounds, the dates run
    from the first summary to the last.
    """
    stored = spark.read.schema("topic string, visitors binary, date date").parquet(path)
    bounds = stored.agg(F.min("date"), F.max("date")).first()
    first, last = (F.lit(given or found).cast("date") for given, found in zip((first_date, last_date), bounds))
    counted = stored.where(F.col("date").between(F.date_sub(first, days - 1), last))
    ends = F.sequence(F.greatest("date", first), F.least(F.date_add("date", days - 1), last))
    return counted.select(F.explode(ends).alias("date"), "topic", "visitors").groupBy("date", "topic").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors_est"))


def weekly_active_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct visitors of the seven days up to each date, per section and for the whole site."""
    wh = warehouse(spark, source, "weekly_active_visitors")
    summarize_days(wh.fact(), label_dimension(wh.dimension_entries(), "topic"), wh.out("visitor_summaries"))
    return active_visitors(spark, wh.out("visitor_summaries"), days=7)
