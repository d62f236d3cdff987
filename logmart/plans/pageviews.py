"""Page-view reports: views by dimension, top-k, counts, daily and hourly series.

All reports read the star fact (or the clean hits) and aggregate per key
before joining labels, so the hits themselves are never shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmart.functions.times import utc_date
from logmart.functions.referers import referer_source_id, referer_source_label
from logmart.functions.requests import is_static_asset
from logmart.operators import reports
from logmart.operators.dimensions import label_dimension
from logmart.plans.jobs import warehouse
from logmart.plans.layers import Warehouse
from logmart.sources.tables import read_table

# Dimensions of the daily cube, in the order of its columns.
CUBE = ["device", "topic", "location", "source"]


def _views(wh: Warehouse, dimension: str) -> DataFrame:
    return reports.views_by_label(wh.fact(), wh.dimension_entries(), dimension)


def views_by_device(spark: SparkSession, source: str) -> DataFrame:
    """Successful page views per device class."""
    return _views(warehouse(spark, source, "views_by_device"), "device").select("device", "sum_pv")


def views_by_topic(spark: SparkSession, source: str) -> DataFrame:
    """Successful page views per site section."""
    return _views(warehouse(spark, source, "views_by_topic"), "topic").select("topic", "sum_pv")


def views_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Successful page views per district."""
    return _views(warehouse(spark, source, "views_by_location"), "location").select("location", "sum_pv")


def views_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Successful page views per traffic source."""
    return _views(warehouse(spark, source, "views_by_source"), "source").select("source", "sum_pv")


def views_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Successful page views per hour of day, pooled over all days, ordered by hour."""
    wh = warehouse(spark, source, "views_by_hour")
    return reports.views_by_hour(wh.fact(), wh.time_dimension())


def top_topics(spark: SparkSession, source: str) -> DataFrame:
    """The three most-viewed site sections with views and rank."""
    wh = warehouse(spark, source, "top_topics")
    ranked = reports.top_k(_views(wh, "topic"), "topic", 3)
    return ranked.select("topic", "sum_pv", "rank").orderBy(F.col("sum_pv").desc(), "topic")


def top_hours(spark: SparkSession, source: str) -> DataFrame:
    """The three busiest hours of day with views and rank."""
    wh = warehouse(spark, source, "top_hours")
    ranked = reports.top_k(reports.views_by_hour(wh.fact(), wh.time_dimension()), "hour", 3)
    return ranked.select("hour", "sum_pv", "rank").orderBy(F.col("sum_pv").desc(), "hour")


def top_topics_daily(spark: SparkSession, source: str) -> DataFrame:
    """The three most-viewed site sections of each day, ranked within the day."""
    wh = warehouse(spark, source, "top_topics_daily")
    daily = reports.views_by_label(wh.fact(), wh.dimension_entries(), "topic", group=["date"])
    ranked = reports.top_k(daily, "topic", 3, group=["date"])
    return ranked.select("date", "topic", "sum_pv", "rank")


def count_hits(spark: SparkSession, source: str) -> DataFrame:
    """Number of fact rows (clean hits, repeats included)."""
    wh = warehouse(spark, source, "count_hits")
    return wh.fact().agg(F.count(F.lit(1)).alias("cnt"))


def count_by_dimension_outer(spark: SparkSession, source: str) -> DataFrame:
    """Hits per label of each dimension; unmatched hits form a null label counted as zero."""
    wh = warehouse(spark, source, "count_by_dimension_outer")
    fact, entries = wh.fact(), wh.dimension_entries()
    parts = [
        reports.count_by_label_outer(fact, entries, dim).select(F.lit(dim).alias("dimension"), "label", "cnt")
        for dim in ("device", "topic", "location", "source")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows per device class and per site section, by row count."""
    wh = warehouse(spark, source, "count_by_dimension")
    fact, entries = wh.fact(), wh.dimension_entries()
    device = reports.views_by_label(fact, entries, "device", out="cnt")
    topic = reports.views_by_label(fact, entries, "topic", out="cnt")
    return device.select(F.lit("device").alias("dimension"), F.col("device").alias("label"), "cnt").unionByName(
        topic.select(F.lit("topic").alias("dimension"), F.col("topic").alias("label"), "cnt"))


def distinct_referer_ids(spark: SparkSession, source: str) -> DataFrame:
    """The source id of each distinct raw referer among clean hits (ids repeat)."""
    wh = warehouse(spark, source, "distinct_referer_ids")
    return wh.clean().select("referer").distinct().select(referer_source_id(F.col("referer")).alias("source_id"))


def daily_page_views(spark: SparkSession, source: str) -> DataFrame:
    """Per date with a clean hit: views and visits started that date."""
    wh = warehouse(spark, source, "daily_page_views")
    views = wh.clean().groupBy("date").agg(F.count(F.lit(1)).alias("views"))
    started = wh.visits().groupBy(utc_date(F.col("start_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("visits_started"))
    return views.join(started, "date", "left").select(
        "date", "views", F.coalesce("visits_started", F.lit(0)).cast("bigint").alias("visits_started"))


def hourly_page_views(spark: SparkSession, source: str) -> DataFrame:
    """Clean hits per calendar (date, hour)."""
    wh = warehouse(spark, source, "hourly_page_views")
    return wh.clean().groupBy("date", "hour").agg(F.count(F.lit(1)).alias("views"))


def daily_topic_views(spark: SparkSession, source: str) -> DataFrame:
    """Views per (date, site section label)."""
    wh = warehouse(spark, source, "daily_topic_views")
    return reports.views_by_label(wh.fact(), wh.dimension_entries(), "topic", group=["date"]).select(
        "date", "topic", "sum_pv")


def daily_unique_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Distinct visitors per date (the unknown visitor ``-`` not counted)."""
    wh = warehouse(spark, source, "daily_unique_visitors")
    known = F.when(F.col("sessionid") != "-", F.col("sessionid"))
    return wh.clean().groupBy("date").agg(F.countDistinct(known).alias("visitors"))


def unique_visitors_by_topic(spark: SparkSession, source: str) -> DataFrame:
    """Distinct visitors per site section label over the whole input (``-`` not counted)."""
    wh = warehouse(spark, source, "unique_visitors_by_topic")
    return _visitors_by_topic(wh, exact=True).withColumnRenamed("_v", "visitors")


def _visitors_by_topic(wh: Warehouse, exact: bool) -> DataFrame:
    fact = wh.fact()
    dim = wh.dimension_entries().where(F.col("dimension") == "topic").select(
        F.col("id").alias("topic_id"), F.col("label").alias("topic"))
    known = F.when(F.col("sessionid") != "-", F.col("sessionid"))
    pairs = fact.where(F.col("topic_id").isNotNull()).select("topic_id", known.alias("v"))
    if exact:
        per_key = pairs.distinct().groupBy("topic_id").agg(F.count("v").alias("_v"))
        return per_key.join(dim, "topic_id").groupBy("topic").agg(F.sum("_v").cast("bigint").alias("_v"))
    per_topic = pairs.join(dim, "topic_id")
    return per_topic.groupBy("topic").agg(F.approx_count_distinct("v", 0.01).cast("double").alias("_v"))


def source_views_daily(spark: SparkSession, source: str) -> DataFrame:
    """Clean hits per (date, traffic-source label)."""
    wh = warehouse(spark, source, "source_views_daily")
    return wh.clean().groupBy("date", referer_source_label(F.col("referer")).alias("source_label")).agg(
        F.count(F.lit(1)).alias("views"))


def status_summary_daily(spark: SparkSession, source: str) -> DataFrame:
    """Hits and bytes per (date, status) over all detail rows, failures included."""
    wh = warehouse(spark, source, "status_summary_daily")
    return wh.detail().groupBy("date", "status").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(F.col("sent_bytes").try_cast("bigint")).cast("bigint").alias("bytes"))


def top_error_paths(spark: SparkSession, source: str) -> DataFrame:
    """The twenty (path, status) pairs with most failed requests (status 400 or above)."""
    from logmart.functions.requests import request_path
    from pyspark.sql import Window

    wh = warehouse(spark, source, "top_error_paths")
    failed = wh.detail().where(F.col("status").try_cast("int") >= 400)
    counts = failed.groupBy(request_path(F.col("request")).alias("path"), "status").agg(
        F.count(F.lit(1)).alias("hits"))
    keys = [F.col("hits").desc(), F.col("path").asc_nulls_last(), F.col("status").asc()]
    # Sort-and-limit keeps 20 candidates per task; only those 20 rows are numbered.
    top = counts.orderBy(*keys).limit(20)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def drop_static_assets(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct path of clean hits with hits and the strict and loose asset flags."""
    wh = warehouse(spark, source, "drop_static_assets")
    return wh.clean().groupBy("path").agg(F.count(F.lit(1)).alias("hits")).select(
        "path", "hits", is_static_asset(F.col("path")).alias("asset"),
        is_static_asset(F.col("path"), loose=True).alias("asset_loose"))


def views_by_topic_without_assets(spark: SparkSession, source: str) -> DataFrame:
    """Views per site section after removing static-asset hits (strict rule)."""
    wh = warehouse(spark, source, "views_by_topic_without_assets")
    pages = wh.fact().where(~is_static_asset(F.col("path")))
    return reports.views_by_label(pages, wh.dimension_entries(), "topic").select("topic", "sum_pv")


def weekly_visitor_retention(spark: SparkSession, source: str) -> DataFrame:
    """Per week of first visit (its Monday) and week since: visitors who came, and their share of the cohort."""
    hits = warehouse(spark, source, "weekly_visitor_retention").clean().where(F.col("sessionid") != "-")
    monday = F.date_sub("date", F.weekday("date"))
    visitors = hits.groupBy("sessionid").agg(F.min(monday).alias("cohort_week"), F.collect_set(monday).alias("weeks"))
    active = visitors.select("cohort_week", F.explode("weeks").alias("week")).groupBy(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("visitors"))
    # Everyone of a cohort is active in week 0.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


def cube_by_date(hits: DataFrame) -> DataFrame:
    """Views and distinct visitors per date for all 16 combinations of the labels of ``hits`` (``date, sessionid`` and ``CUBE``).

    A visitor's hits of a date are gathered in one row, which lists each cell of the cube that they touch
    once.  So visitors are counted like views, and no task holds the visitors of a cell.
    """
    subsets = [[d for d in CUBE if d in chosen] for n in range(len(CUBE) + 1) for chosen in combinations(CUBE, n)]

    def cell(keys: Column, subset: list[str]) -> Column:
        """A cell as text, which unlike a structure is quickly compared; null labels are left out."""
        return F.to_json(F.struct(F.lit(",".join(subset)).alias("dims"), *[keys[d].alias(d) for d in subset]))

    def touched(subset: list[str]) -> Column:
        return F.array_distinct(F.transform("keys", lambda keys: cell(keys, subset)))

    views = hits.groupBy("date", *CUBE).agg(F.count(F.lit(1)).alias("views")).select(
        "date", F.explode(F.array(*[cell(F.struct(*CUBE), subset) for subset in subsets])).alias("cell"), "views", F.lit(0).alias("visitors"))
    visitors = hits.where("sessionid <> '-'").select("date", "sessionid", F.struct(*CUBE).alias("keys")).repartition("date", "sessionid").groupBy(
        "date", "sessionid").agg(F.collect_set("keys").alias("keys"))
    cells = F.explode(F.flatten(F.array(*map(touched, subsets)))).alias("cell")
    counted = views.unionByName(visitors.select("date", cells, F.lit(0).alias("views"), F.lit(1).alias("visitors")))
    return counted.groupBy("date", "cell").agg(F.sum("views").alias("views"), F.sum("visitors").alias("visitors")).withColumn(
        "cell", F.from_json("cell", ", ".join(f"{c} string" for c in ["dims", *CUBE]))).select("date", "cell.*", "views", "visitors")


def daily_page_view_cube(spark: SparkSession, source: str) -> DataFrame:
    """Views and distinct visitors per date for all 16 combinations of the four label dimensions, stored by date."""
    wh = warehouse(spark, source, "daily_page_view_cube")
    hits = wh.fact().select("date", "sessionid", *[f"{d}_id" for d in CUBE])
    for dimension in CUBE:
        labels = label_dimension(wh.dimension_entries(), dimension)
        hits = hits.join(labels.select(F.col("id").alias(f"{dimension}_id"), F.col("label").alias(dimension)), f"{dimension}_id", "left")
    cube = cube_by_date(hits)
    cube.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(wh.out("cube"))
    return read_table(spark, wh.out("cube"), cube.schema).select(*cube.columns)
