"""Streaming jobs over landed lines.

Each job takes the landing folder's new files as a micro-batch, keeps the first copy of
every line position, and leaves out positions that earlier micro-batches had.
Every micro-batch writes partitions of its own number, so one that is repeated after
a crash replaces what it had written, and results survive stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmart.functions.times import utc_hour_start
from logmart.operators.dimensions import label_dimension
from logmart.operators.enrich import classify_device_with, classify_topic
from logmart.operators.parse import add_hit_time, parse_lines, rejected, without_parsed_text
from logmart.operators.visits import VISIT_GAP_MS
from logmart.plans.incremental import file_day
from logmart.plans.layers import CALENDAR, PARSED_COLUMNS, POSITION, Warehouse
from logmart.plans.visit_store import VisitStore
from logmart.session import path_exists
from logmart.sources.landing import LANDED_SCHEMA, distinct_positions

STREAM_DETAIL_COLUMNS = [
    "file_name", "line_no", "ip", "sessionid", "time", "request", "status", "referer", "user_agent", "district",
    "source", "year", "month", "day",
]

# Files that a task writing new lines holds open; it sorts only the lines of further days.
OPEN_DAYS = 64

Handler = Callable[[DataFrame, int], None]


class StreamJobs:
    """The streaming jobs over one landing folder, with lookups from ``lookup_source``.

    ``folder`` holds outputs and checkpoints, one subfolder per job.  A micro-batch takes all new files, or
    ``files_per_trigger`` of them; a delivery's files must then be taken together.
    """

    def __init__(self, spark: SparkSession, landing: str, lookup_source: str, folder: str,
                 files_per_trigger: int | None = None):
        self.spark = spark
        self.landing = landing
        self.folder = folder.rstrip("/")
        self.files_per_trigger = files_per_trigger
        self.lookups = Warehouse(spark, lookup_source)

    def _new_lines(self, batch: DataFrame, path: str, epoch: int) -> DataFrame:
        """Parsed lines of the positions that are new in this micro-batch, stored by file day and micro-batch.

        Copies of a position share its file, so only positions of the same file days are compared.
        """
        seen = None
        if path_exists(self.spark, path):
            days = [r.file_day for r in batch.select(file_day(F.col("file_name")).alias("file_day")).distinct().collect()]
            seen = batch.sparkSession.read.parquet(path).select(*POSITION, F.col("file_day").cast("string"), "epoch")
            seen = seen.where(F.col("file_day").isin(days) & (F.col("epoch") < epoch))
        first = distinct_positions(batch, seen=seen).withColumn("file_day", file_day(F.col("file_name")))
        # Written to all file days at once: sorting whole lines by day first would take a task gigabytes.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_DAYS)
        lines = without_parsed_text(add_hit_time(parse_lines(first))).withColumn("epoch", F.lit(epoch).cast("long"))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_day", "epoch").parquet(path)
        return self.spark.read.schema(lines.schema).parquet(path).where(F.col("epoch") == epoch)

    def _detail(self, lines: DataFrame) -> DataFrame:
        timed = lines.where(F.col("layout_ok") & F.col("time").isNotNull()).select(*PARSED_COLUMNS, "time", *CALENDAR)
        return self.lookups.enriched(timed)

    def _clean(self, lines: DataFrame) -> DataFrame:
        ok = self._detail(lines).where(F.col("status").try_cast("int") < 400)
        with_device = classify_device_with(ok, self.lookups.agent_winners())
        return classify_topic(with_device, self.lookups.topic_rules())

    def _run(self, name: str, handle: Handler) -> None:
        """Give every micro-batch's new lines to ``handle`` until no file is left."""
        def sink(batch: DataFrame, epoch: int) -> None:
            handle(self._new_lines(batch, f"{self.folder}/{name}/lines", epoch), epoch)

        reader = self.spark.readStream.schema(LANDED_SCHEMA)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        query = (
            reader.parquet(self.landing).writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{self.folder}/{name}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # -- jobs -----------------------------------------------------------------

    def ingest(self) -> None:
        """Parsed rows and quarantined lines of each micro-batch, exactly once."""
        out = f"{self.folder}/ingest"

        def handle(lines: DataFrame, epoch: int) -> None:
            lines.where("layout_ok").select(*PARSED_COLUMNS).write.mode("overwrite").parquet(f"{out}/parsed/epoch={epoch}")
            rejected(lines).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")

        self._run("ingest", handle)

    def detail_upsert(self) -> None:
        """New positions go into the day-partitioned detail table; known positions are never re-added."""
        out = f"{self.folder}/detail_upsert"

        def handle(lines: DataFrame, epoch: int) -> None:
            rows = self._detail(lines).select(*STREAM_DETAIL_COLUMNS).withColumn("epoch", F.lit(epoch))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "month", "day", "epoch").parquet(f"{out}/detail"))

        self._run("detail_upsert", handle)

    def _count_hours(self, name: str, hits_of: Callable[[DataFrame], DataFrame], keys: list[str]) -> None:
        """Count each micro-batch's hits per event-time hour and ``keys``; late hits add to their own hour."""
        def handle(lines: DataFrame, epoch: int) -> None:
            hits_of(lines).groupBy(utc_hour_start(F.col("time")).alias("window_start"), *keys).agg(
                F.count(F.lit(1)).alias("views")).write.mode("overwrite").parquet(f"{self.folder}/{name}/counts/epoch={epoch}")

        self._run(name, handle)

    def _hour_totals(self, name: str, keys: list[str]) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}/counts").groupBy("window_start", *keys).agg(F.sum("views").alias("views"))

    def hourly_views(self) -> None:
        """Clean hits per event-time hour."""
        self._count_hours("hourly_views", self._clean, [])

    def topic_hourly_views(self) -> None:
        """Clean hits per (event-time hour, site-section label with a dimension id)."""
        topics = label_dimension(self.lookups.dimension_entries(), "topic").select(F.col("label").alias("topic"))
        self._count_hours("topic_hourly_views", lambda lines: self._clean(lines).join(topics, "topic"), ["topic"])

    def visits(self, gap_ms: int = VISIT_GAP_MS) -> None:
        """Visits, merged in their store as late hits arrive."""
        store = VisitStore(self.spark, f"{self.folder}/visits/store", gap_ms)
        self._run("visits", lambda lines, epoch: store.load(f"{epoch:012}", self._clean(lines)))

    # -- results --------------------------------------------------------------

    def parsed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/ingest/parsed").select(*PARSED_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/ingest/quarantine").select("file_name", "line_no", "line", "reason")

    def detail(self) -> DataFrame:
        schema = T.StructType([f for f in self._detail_schema().fields])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/detail_upsert/detail").select(*STREAM_DETAIL_COLUMNS)

    def _detail_schema(self) -> T.StructType:
        fields = {
            "file_name": T.StringType(), "line_no": T.LongType(), "ip": T.StringType(), "sessionid": T.StringType(),
            "time": T.TimestampType(), "request": T.StringType(), "status": T.StringType(),
            "referer": T.StringType(), "user_agent": T.StringType(), "district": T.StringType(),
            "source": T.StringType(), "year": T.StringType(), "month": T.StringType(), "day": T.StringType(),
            "epoch": T.LongType(),
        }
        return T.StructType([T.StructField(k, v) for k, v in fields.items()])

    def hourly_result(self) -> DataFrame:
        return self._hour_totals("hourly_views", [])

    def topic_hourly_result(self) -> DataFrame:
        return self._hour_totals("topic_hourly_views", ["topic"])

    def visit_result(self) -> DataFrame:
        """Every visit of every visitor, the last included."""
        return VisitStore(self.spark, f"{self.folder}/visits/store").visits()
