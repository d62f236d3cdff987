"""Data-quality reports on landing, parsing and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.functions.network import is_ipv4
from logmart.functions.referers import SITE, linking_page
from logmart.functions.requests import request_path
from logmart.operators.enrich import classify_device_with
from logmart.operators.models import MONITOR_DEVICE
from logmart.operators.outages import failure_runs
from logmart.plans.jobs import ingest, warehouse
from logmart.plans.layers import Warehouse
from logmart.sources.landing import mark_repeated
from logmart.sources.tables import read_table, write_table

_FILE_HOUR = r"access-([0-9]{10})\.log$"


def file_hour(file_name) -> F.Column:
    """The UTC hour named by ``access-yyyyMMddHH.log`` in a file name (null if absent)."""
    digits = F.regexp_extract(file_name, _FILE_HOUR, 1)

    def part(start: int, length: int):
        return F.substring(digits, start, length).try_cast("int")

    stamp = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(digits != "", stamp)


def redelivered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Line positions landed more than once: copies, first and last arrival, batches, same text."""
    # Only lines that may have copies are shuffled.
    landed = mark_repeated(Warehouse(spark, source).landed()).where("_repeated")
    texts = F.countDistinct("line") + F.max(F.col("line").isNull().cast("int"))
    return (
        landed.groupBy("file_name", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.countDistinct("batch_id").alias("batches"),
            (texts <= 1).alias("same_text"),
        )
        .where(F.col("copies") > 1)
    )


def landing_batch_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per batch: rows, new and repeated positions, files, and arrival span."""
    landed = Warehouse(spark, source).landed()
    per_batch = landed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("file_name").alias("files"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    # Batches of each position in ascending order: the first is where it was new.
    batches = landed.groupBy("file_name", "line_no").agg(F.array_sort(F.collect_set("batch_id")).alias("b"))
    seen = batches.select(F.posexplode("b").alias("pos", "batch_id")).groupBy("batch_id").agg(
        F.count(F.when(F.col("pos") == 0, 1)).alias("new_positions"),
        F.count(F.when(F.col("pos") > 0, 1)).alias("repeated_positions"),
    )
    return per_batch.join(seen, "batch_id").select(
        "batch_id", "rows", "new_positions", "repeated_positions", "files", "first_received_at", "last_received_at"
    )


def late_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines whose hit time is before the hour of the file they were written into."""
    wh = warehouse(spark, source, "late_lines")
    detail = wh.lines().where(F.col("layout_ok") & F.col("time").isNotNull()).select("file_name", "line_no", "time")
    hour = file_hour(F.col("file_name"))
    late = (F.unix_millis(F.col("file_hour")) - F.unix_millis(F.col("time"))) / F.lit(60000)
    return (
        detail.withColumn("file_hour", hour)
        .where(F.col("time") < F.col("file_hour"))
        .withColumn("late_minutes", F.floor(late).cast("bigint"))
    )


def parse_yield_by_file(spark: SparkSession, source: str) -> DataFrame:
    """Per log file: distinct positions, parsed, layout failures and bad times."""
    lines = warehouse(spark, source, "parse_yield_by_file").lines()
    good_time = F.col("time").isNotNull()
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("layout_ok") & good_time, 1)).alias("parsed"),
        F.count(F.when(~F.col("layout_ok"), 1)).alias("bad_layout"),
        F.count(F.when(F.col("layout_ok") & ~good_time, 1)).alias("bad_time"),
    )


def lookup_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Share of clean hits each lookup resolves (district, device, topic)."""
    clean = warehouse(spark, source, "lookup_coverage").clean()
    totals = clean.agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("district_matched"), 1)).alias("district"),
        F.count(F.when(F.col("device_matched"), 1)).alias("device"),
        F.count(F.when(F.col("topic_matched"), 1)).alias("topic"),
    )
    rows = totals.select(
        "hits",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("lookup"), F.col(name).alias("matched")) for name in ("district", "device", "topic")
        ])).alias("m"),
    )
    return rows.select(F.col("m.lookup").alias("lookup"), "hits", F.col("m.matched").alias("matched")).withColumn(
        "share", F.when(F.col("hits") > 0, F.col("matched") / F.col("hits")))


def unknown_agents(spark: SparkSession, source: str) -> DataFrame:
    """User agents of clean hits that match no dictionary key, with hits and visitors."""
    clean = warehouse(spark, source, "unknown_agents").clean()
    known = F.when(F.col("sessionid") != "-", F.col("sessionid"))
    return clean.where(~F.col("device_matched")).groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct(known).alias("visitors"))


def unmapped_ips(spark: SparkSession, source: str) -> DataFrame:
    """Client IPs of clean hits that no range covers, with validity and hits."""
    clean = warehouse(spark, source, "unmapped_ips").clean()
    return clean.where(~F.col("district_matched")).groupBy("ip").agg(F.count(F.lit(1)).alias("hits")).select(
        "ip", is_ipv4(F.col("ip")).alias("valid"), "hits")


def unclassified_requests(spark: SparkSession, source: str) -> DataFrame:
    """Request paths of clean hits that match no site-section rule, with hits."""
    clean = warehouse(spark, source, "unclassified_requests").clean()
    return clean.where(~F.col("topic_matched")).groupBy("path").agg(F.count(F.lit(1)).alias("hits"))


def strict_ingest_by_file(spark: SparkSession, source: str) -> DataFrame:
    """Load each log file whole or not at all: one line that does not fit the layout fails its file."""
    wh = warehouse(spark, source, "strict_ingest_by_file")
    bad = F.min(F.when(~F.col("layout_ok"), F.col("line_no")))
    files = wh.lines().groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), bad.alias("first_bad_line"))
    files = files.withColumn("loaded", F.col("first_bad_line").isNull())
    write_table(wh.parsed().join(files.where("loaded"), "file_name", "left_semi"), wh.out("strict_parsed"))
    return files.select("file_name", "loaded", "lines",
                        F.when(F.col("loaded"), F.col("lines")).otherwise(0).alias("written_lines"), "first_bad_line")


def monitor_outages(spark: SparkSession, source: str) -> DataFrame:
    """Unbroken runs of failed monitoring probes, with their start, recovery and length."""
    wh = warehouse(spark, source, "monitor_outages")
    probes = classify_device_with(wh.detail(), wh.agent_winners()).where(
        F.col("device_matched") & (F.col("device") == MONITOR_DEVICE))
    # The status is a number of any length, compared as text.
    code = F.regexp_replace("status", "^0+", "")
    failed = (F.length(code) > 3) | ((F.length(code) == 3) & (code >= "400"))
    return failure_runs(probes.select("time", "file_name", "line_no", failed.alias("failed")))


class MalformedLine(ValueError):
    """A line that does not fit the layout, by its position."""

    def __init__(self, file_name: str, line_no: int, line: str | None):
        super().__init__(f"{file_name}, line {line_no} does not fit the layout: {line!r}")
        self.file_name, self.line_no, self.line = file_name, line_no, line


def ingest_or_abort(wh: Warehouse) -> DataFrame:
    """Store the parsed layer only if every line fits the layout.

    Otherwise raise ``MalformedLine`` for the first that does not, in order of file name and line
    number, before anything is written; the stored layer stays as it was.
    """
    bad = wh.lines().where(~F.col("layout_ok"))
    first = bad.agg(F.min(F.struct("file_name", "line_no", "line")).alias("first")).first()["first"]
    if first is not None:
        raise MalformedLine(*first)
    return ingest(wh)


def abort_on_malformed_line(spark: SparkSession, source: str) -> DataFrame:
    """Try to replace the stored parsed layer by a load that stops at the first malformed line.

    Returns whether it was loaded, the line that stopped it (nulls if none), and the rows stored before and after.
    """
    wh = warehouse(spark, source, "abort_on_malformed_line")
    before = ingest(wh).count()
    stopped = (None, None, None)
    try:
        ingest_or_abort(wh)
    except MalformedLine as e:
        stopped = (e.file_name, e.line_no, e.line)
    after = read_table(spark, wh.out("parsed")).count()
    return spark.createDataFrame([(stopped[0] is None, *stopped, before, after)],
                                 "loaded boolean, file_name string, line_no bigint, line string, rows_before bigint, rows_after bigint")


def broken_links(hits: DataFrame, site: str = SITE) -> DataFrame:
    """Links of the site's own pages to paths whose latest request found nothing (status 404).

    ``hits`` has ``file_name, line_no, time, request, status, referer``.  One row per page and path:
    the requests through that link that found nothing, and the latest one's time.
    """
    status = F.col("status").try_cast("int")
    hits = hits.select("time", "file_name", "line_no", request_path(F.col("request")).alias("path"), (status == 404).alias("missing"),
                       linking_page(F.col("referer"), site).alias("page")).where("path is not null")
    latest = hits.groupBy("path").agg(F.max_by(F.coalesce("missing", F.lit(False)), F.struct("time", "file_name", "line_no")).alias("gone"))
    clicks = hits.where(F.col("missing") & F.col("page").isNotNull()).groupBy("page", "path").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("time").alias("last_click"))
    return clicks.join(latest.where("gone"), "path", "left_semi").select("page", "path", "clicks", "last_click")


def broken_internal_links(spark: SparkSession, source: str) -> DataFrame:
    """The site's own pages that link to missing pages, with how often visitors followed the link."""
    lines = warehouse(spark, source, "broken_internal_links").lines()
    return broken_links(lines.where(F.col("layout_ok") & F.col("time").isNotNull()))
