"""Lookup reports: the parsed lookup files and what each lookup makes of the log.

The per-value reports (one row per distinct IP, agent, request or referer)
resolve the lookup on every parsed hit and then aggregate, so hot values are
folded by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.functions.network import ipv4_to_number
from logmart.functions.referers import referer_source_id, referer_source_label
from logmart.operators.dimensions import dimension_conflicts
from logmart.operators.enrich import (
    classify_device_with,
    classify_topic,
    locate_in_segments,
)
from logmart.plans.jobs import warehouse
from logmart.plans.layers import Warehouse
from logmart.sources import lookups


def parse_ip_ranges(spark: SparkSession, source: str) -> DataFrame:
    """IP-to-district file as numeric inclusive ranges (line_no, lo, hi, district)."""
    return Warehouse(spark, source).ip_ranges()


def parse_agent_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """User-agent dictionary as (line_no, user_agent, device), every line kept."""
    return Warehouse(spark, source).agent_dictionary()


def parse_topic_rules(spark: SparkSession, source: str) -> DataFrame:
    """Site-section rules as (line_no, topic, prefix)."""
    return Warehouse(spark, source).topic_rules()


def load_dimension_files(spark: SparkSession, source: str) -> DataFrame:
    """The four label dimension files as (dimension, id, label); fails on conflicting entries."""
    return Warehouse(spark, source).dimension_entries(validate=True).select("dimension", "id", "label")


def ip_to_number(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct client IP text with its base-256 number (null unless dotted IPv4) and hits."""
    parsed = warehouse(spark, source, "ip_to_number").parsed()
    return parsed.groupBy("ip").agg(F.count(F.lit(1)).alias("hits")).select(
        "ip", ipv4_to_number(F.col("ip")).alias("ip_num"), "hits"
    )


def geolocate_hits(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct client IP with its district, whether a range matched, and hits."""
    wh = warehouse(spark, source, "geolocate_hits")
    per_ip = wh.parsed().groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    located = locate_in_segments(per_ip, wh.range_buckets())
    return located.select("ip", "district", F.col("district_matched").alias("matched"), "hits")


def classify_devices(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct user agent with its device class (or itself), match flag and hits."""
    wh = warehouse(spark, source, "classify_devices")
    per_agent = wh.parsed().groupBy("user_agent").agg(F.count(F.lit(1)).alias("hits"))
    classified = classify_device_with(per_agent, wh.agent_winners())
    return classified.select("user_agent", "device", F.col("device_matched").alias("matched"), "hits")


def classify_topics(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct request line with its path, site section (or itself), match flag and hits."""
    wh = warehouse(spark, source, "classify_topics")
    per_request = wh.parsed().groupBy("request").agg(F.count(F.lit(1)).alias("hits"))
    classified = classify_topic(per_request, wh.topic_rules())
    return classified.select("request", "path", "topic", F.col("topic_matched").alias("matched"), "hits")


def referer_sources(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct referer with its traffic-source label, source id and hits."""
    parsed = warehouse(spark, source, "referer_sources").parsed()
    return parsed.groupBy("referer").agg(F.count(F.lit(1)).alias("hits")).select(
        "referer",
        referer_source_label(F.col("referer")).alias("source_label"),
        referer_source_id(F.col("referer")).alias("source_id"),
        "hits",
    )


def dimension_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    """Per dimension file: lines, distinct entries, exact repeats, conflicting ids and labels."""
    wh = Warehouse(spark, source)
    raw = wh.dimension_lines()
    per_file = lookups.parse_dimension_lines(raw)
    file_of = F.create_map(*[F.lit(x) for pair in lookups.DIMENSION_FILES.items() for x in pair[::-1]])
    entries = per_file.withColumn("file", file_of[F.col("dimension")])
    lines = raw.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    counted = entries.groupBy("file").agg(F.count(F.lit(1)).alias("entries"))
    conflicts = dimension_conflicts(entries.drop("file")).withColumn("file", file_of[F.col("dimension")])
    bad = conflicts.groupBy("file").agg(
        F.count(F.when(F.col("kind") == "id", 1)).alias("conflicting_ids"),
        F.count(F.when(F.col("kind") == "label", 1)).alias("conflicting_labels"),
    )
    out = lines.join(counted, "file", "left").join(bad, "file", "left")
    return out.select(
        "file",
        "lines",
        F.coalesce("entries", F.lit(0)).alias("entries"),
        (F.col("lines") - F.coalesce("entries", F.lit(0))).alias("repeated_lines"),
        F.coalesce("conflicting_ids", F.lit(0)).alias("conflicting_ids"),
        F.coalesce("conflicting_labels", F.lit(0)).alias("conflicting_labels"),
    ).withColumn("ok", (F.col("conflicting_ids") == 0) & (F.col("conflicting_labels") == 0))
