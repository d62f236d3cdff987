"""Visit reports: visits, their metrics, landing sections and section moves."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmart.functions.referers import SITE, from_outside, referer_source_id
from logmart.functions.times import utc_date
from logmart.operators.visits import consecutive_pairs, drop_last_visit, peak_concurrency, sessionize, with_slices
from logmart.operators.visits import visit_metrics as measure_visits
from logmart.plans.jobs import warehouse
from logmart.plans.layers import FACT_COLUMNS, VISIT_COLUMNS, Warehouse
from logmart.session import work_folder
from logmart.sources.tables import read_table, save_bucketed, write_table


def sessionize_hits(spark: SparkSession, source: str) -> DataFrame:
    """Every clean hit with its visit number (new visit after 31 idle minutes)."""
    wh = warehouse(spark, source, "sessionize_hits")
    return wh.sessionized().select("file_name", "line_no", "sessionid", "time", "visit_no")


def visit_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Every visit with start, end, hit count, duration in ms and as minutes-and-seconds text."""
    return warehouse(spark, source, "visit_metrics").visits()


def visits_of_stored_fact(spark: SparkSession, source: str) -> DataFrame:
    """Every visit, measured from the fact as a table in buckets of visitor and hour, whose hits are not shuffled again."""
    fact = with_slices(warehouse(spark, source, "visits_of_stored_fact").fact().select(*FACT_COLUMNS))
    keys = ["sessionid", "_slice"]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = save_bucketed(fact, "log_star.fact_by_visitor", work_folder(spark, "named", "layers"), keys, [*keys, "_t"], buckets)
    return measure_visits(sessionize(stored)).select(*VISIT_COLUMNS)


def visit_lengths_without_last_visit(spark: SparkSession, source: str) -> DataFrame:
    """Visit-length rows with each visitor's last visit dropped when it has several."""
    visits = warehouse(spark, source, "visit_lengths_without_last_visit").visits()
    return drop_last_visit(visits).select("sessionid", "visit_no", "step_length", "time_length")


def visit_depth_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Number of visits per visit depth (hits per visit)."""
    visits = warehouse(spark, source, "visit_depth_histogram").visits()
    return visits.groupBy("step_length").agg(F.count(F.lit(1)).alias("visits"))


def daily_visit_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per start date: visits, hits, mean depth and duration, single-hit visits."""
    visits = warehouse(spark, source, "daily_visit_summary").visits()
    return visits.groupBy(utc_date(F.col("start_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("step_length").cast("bigint").alias("hits"),
        F.avg("step_length").alias("avg_steps"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.count(F.when(F.col("step_length") == 1, 1)).alias("single_hit_visits"),
    )


def _landing(wh: Warehouse) -> DataFrame:
    """Per visit: the site sections of its first and last hit (null when no rule matched) and its depth."""
    hits = wh.sessionized()
    order = F.struct("time", "file_name", "line_no")
    topic = F.when(F.col("topic_matched"), F.col("topic"))
    return hits.groupBy("sessionid", "visit_no").agg(
        F.min_by(topic, order).alias("landing_topic"),
        F.max_by(topic, order).alias("exit_topic"),
        F.count(F.lit(1)).alias("hits"),
    )


def bounce_rate_by_landing_topic(spark: SparkSession, source: str) -> DataFrame:
    """Per landing section: visits, one-hit visits and the bounce rate."""
    landing = _landing(warehouse(spark, source, "bounce_rate_by_landing_topic"))
    return landing.groupBy("landing_topic").agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("hits") == 1, 1)).alias("bounces")
    ).withColumn("bounce_rate", F.col("bounces") / F.col("visits"))


def landing_to_exit_paths(spark: SparkSession, source: str) -> DataFrame:
    """Visits per pair of landing and exit section, ranked by visits (ties share a rank)."""
    pairs = _landing(warehouse(spark, source, "landing_to_exit_paths")).groupBy("landing_topic", "exit_topic").agg(
        F.count(F.lit(1)).alias("visits"))
    # The window holds one row per pair of sections, whatever the number of visits.
    return pairs.withColumn("rank", F.rank().over(Window.orderBy(F.desc("visits")))).orderBy("rank")


def section_associations(spark: SparkSession, source: str, share: int = 200) -> DataFrame:
    """Association rules between sections read in one visit, from sets in at least 1/``share`` of all visits."""
    hits = warehouse(spark, source, "section_associations").sessionized()
    visits = hits.groupBy("sessionid", "visit_no").agg(
        F.collect_set(F.when(F.col("topic_matched"), F.col("topic"))).alias("items"))
    folder = work_folder(spark, "section_associations")
    write_table(visits.select("items"), folder)
    baskets = read_table(spark, folder)
    total = baskets.count()
    # A slightly lower support, then an exact test, so that rounding loses no set.
    found = FPGrowth(minSupport=(1 - 1e-9) / share).fit(baskets).freqItemsets.where(F.col("freq") * share >= total)
    sets = found.select(F.array_sort("items").alias("items"), "freq").cache()
    rules = sets.where(F.size("items") > 1).select(
        "items", F.col("freq").alias("set_visits"), F.explode("items").alias("section"))
    rules = rules.withColumn("given_items", F.array_remove("items", F.col("section")))
    given = sets.select(F.col("items").alias("given_items"), F.col("freq").alias("given_visits"))
    single = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("section"), F.col("freq").alias("section_visits"))
    confidence = F.col("set_visits") / F.col("given_visits")
    return rules.join(given, "given_items").join(single, "section").select(
        F.array_join("given_items", " ").alias("given"), "section", "set_visits", confidence.alias("confidence"),
        (confidence / (F.col("section_visits") / F.lit(total))).alias("lift"))


def section_moves(wh: Warehouse) -> DataFrame:
    """(from_topic, to_topic, transitions) over consecutive hits within visits."""
    hits = wh.sessionized().withColumn("_topic", F.when(F.col("topic_matched"), F.col("topic")))
    pairs = consecutive_pairs(hits, "_topic", ["file_name", "line_no"])
    return pairs.groupBy(F.col("from_value").alias("from_topic"), F.col("to_value").alias("to_topic")).agg(
        F.count(F.lit(1)).alias("transitions"))


def topic_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Moves from one site section to the next within visits, nulls for unmatched hits."""
    return section_moves(warehouse(spark, source, "topic_transitions"))


def visit_metrics_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Mean visit depth and duration per device, topic, location and source label.

    Each visit is credited, per dimension, to the key of its first hit (the
    lowest non-null key among hits at the first time).  The fact is
    sessionized directly, so keys and visit metrics come from one aggregation.
    """
    wh = warehouse(spark, source, "visit_metrics_by_dimension")
    folder = work_folder(spark, "visit_metrics_by_dimension")
    keys = {"device": "device_id", "topic": "topic_id", "location": "location_id", "source": "source_id"}
    hits = sessionize(wh.fact())
    per_visit = hits.groupBy("sessionid", "visit_no").agg(
        F.count(F.lit(1)).alias("step_length"),
        (F.unix_millis(F.max("time")) - F.unix_millis(F.min("time"))).alias("duration_ms"),
        *[F.min_by(F.col(k), F.struct(F.col("time"), F.col(k).isNull(), F.col(k))).alias(k) for k in keys.values()],
    )
    # Stored once, as four reports read it.
    write_table(per_visit, folder)
    per_visit = read_table(spark, folder)
    entries = wh.dimension_entries()
    out = None
    for dim, key in keys.items():
        labels = entries.where(F.col("dimension") == dim).select(F.col("id").alias(key), F.col("label"))
        part = per_visit.join(labels, key).groupBy("label").agg(
            F.count(F.lit(1)).alias("visits"),
            F.avg("step_length").alias("avg_steps"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        ).select(F.lit(dim).alias("dimension"), "label", "visits", "avg_steps", "avg_duration_ms")
        out = part if out is None else out.unionByName(part)
    return out


def peak_concurrent_visits(spark: SparkSession, source: str) -> DataFrame:
    """Per date, the most visits under way at one moment and the first moment with that many, to size the servers."""
    return peak_concurrency(warehouse(spark, source, "peak_concurrent_visits").visits())


def attribute_visits(sessionized: DataFrame, site: str = SITE) -> DataFrame:
    """One row per visit: ``sessionid, visit_no, source_id`` and whether the source is ``inherited``.

    A visit that an outside page led to has that page's source.  Any other has the source of the
    visitor's latest earlier visit from outside, or 1 (direct) without one.  The visitor ``-``
    stands for many people, so nothing is inherited there.
    """
    came = F.when(from_outside(F.col("referer"), site), referer_source_id(F.col("referer")))
    visits = sessionized.groupBy("sessionid", "visit_no").agg(F.min_by(came, F.struct("time", "file_name", "line_no")).alias("own"))
    # One row per visit: their number per visitor is bounded by the time span, not by the hits.
    before = Window.partitionBy("sessionid").orderBy("visit_no").rowsBetween(Window.unboundedPreceding, -1)
    visits = visits.withColumn("earlier", F.when(F.col("sessionid") != "-", F.last("own", ignorenulls=True).over(before)))
    return visits.select("sessionid", "visit_no", F.coalesce("own", "earlier", F.lit(1)).alias("source_id"),
                         (F.col("own").isNull() & F.col("earlier").isNotNull()).alias("inherited"))


def visit_source_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Visits per traffic source that last brought the visitor, and how many of them were returns without a new source."""
    wh = warehouse(spark, source, "visit_source_attribution")
    counts = attribute_visits(wh.sessionized()).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("inherited").alias("returning_visits"))
    labels = wh.dimension_entries().where(F.col("dimension") == "source").select(F.col("id").alias("source_id"), F.col("label").alias("source"))
    return counts.join(labels, "source_id", "left").select("source_id", "source", "visits", "returning_visits")
