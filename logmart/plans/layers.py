"""The warehouse layers, from landed lines to the star fact and visits.

    landed -> positions -> parsed (+ quarantine) -> detail -> clean -> fact
                                                             \\-> visits

``Warehouse`` builds each layer once per instance as a DataFrame.  Layers used
by several downstream plans (clean hits, the time dimension) are written to
the instance's folder and read back, which cuts the lineage and keeps the
raw parse from running twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.functions.referers import referer_source_id, referer_source_label
from logmart.operators import dimensions as dims
from logmart.operators.enrich import (
    classify_device_with,
    classify_topic,
    dictionary_winners,
    locate_in_segments,
    range_segments,
    segment_buckets,
)
from logmart.operators.parse import PARSED_FIELDS, add_hit_time, parse_lines, rejected, without_parsed_text
from logmart.operators.visits import sessionize, visit_metrics
from logmart.sources import landing, lookups
from logmart.plans.sizing import measured
from logmart.session import path_exists, read_marker, write_marker
from logmart.sources.tables import read_table, write_days, write_table

# Part of the key of stored shared layers: raise it when the rows or columns of a layer change.
LAYERS_VERSION = 4

POSITION = ["file_name", "line_no"]
PARSED_COLUMNS = POSITION + PARSED_FIELDS
CALENDAR = ["date", "year", "month", "day", "hour"]
DETAIL_COLUMNS = PARSED_COLUMNS + ["time"] + CALENDAR + ["district", "source"]
CLEAN_COLUMNS = [
    "file_name", "line_no", "ip", "district", "sessionid", "time", "date", "year", "month", "day", "hour",
    "referer", "request", "device", "topic",
]
FACT_COLUMNS = [
    "file_name", "line_no", "ip", "sessionid", "time", "location_id", "device_id", "topic_id", "source_id",
    "time_id", "year", "month", "day",
]
VISIT_COLUMNS = ["sessionid", "visit_no", "start_time", "end_time", "step_length", "duration_ms", "time_length"]

# Extra columns the clean layer carries for downstream reports.
CLEAN_EXTRAS = ["user_agent", "path", "district_matched", "device_matched", "topic_matched", "received_at"]


class Warehouse:
    """Layers over one input folder of landed lines and lookup files.

    ``source`` holds ``access_log``, ``ip_ranges``, ``agent_dictionary``,
    ``topic_rules`` and ``dim_lines`` as Parquet.  ``folder`` is where shared
    layers are written; without it every layer stays a lazy plan.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str | None = None,
                 landed: DataFrame | None = None, shared: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = folder.rstrip("/") if folder else None
        self.shared = shared.rstrip("/") if shared else None
        self._landed = landed
        self._cache: dict[str, DataFrame] = {}

    # -- inputs ---------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def out(self, name: str) -> str:
        if not self.folder:
            raise ValueError("this step writes tables; give the Warehouse a folder")
        return f"{self.folder}/{name}"

    def use(self, layer: str, stored: DataFrame) -> None:
        """Take a stored table as ``layer`` instead of building it."""
        self._cache[layer] = stored

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def landed(self) -> DataFrame:
        if self._landed is not None:
            return self._landed
        return landing.read_landed(self.spark, self.path("access_log"))

    def ip_ranges(self) -> DataFrame:
        return self._memo("ip_ranges", lambda: lookups.parse_ip_ranges(
            lookups.read_lookup(self.spark, self.path("ip_ranges"))))

    def agent_dictionary(self) -> DataFrame:
        return self._memo("agent_dictionary", lambda: lookups.parse_agent_dictionary(
            lookups.read_lookup(self.spark, self.path("agent_dictionary"))))

    def topic_rules(self) -> DataFrame:
        return self._memo("topic_rules", lambda: lookups.parse_topic_rules(
            lookups.read_lookup(self.spark, self.path("topic_rules"))).cache())

    def range_buckets(self) -> DataFrame:
        """Disjoint IP segments by /16 bucket, stored and cached."""
        return self._memo("range_buckets", lambda: measured(
            self._persist("range_buckets", lambda: segment_buckets(range_segments(self.ip_ranges())))))

    def agent_winners(self) -> DataFrame:
        """One dictionary entry per agent key, cached."""
        return self._memo("agent_winners", lambda: measured(dictionary_winners(self.agent_dictionary())))

    def dimension_lines(self) -> DataFrame:
        return lookups.read_dimension_lines(self.spark, self.path("dim_lines"))

    def dimension_entries(self, validate: bool = True) -> DataFrame:
        """(dimension, id, label) of the four label files, validated one to one."""
        def build():
            entries = lookups.parse_dimension_lines(self.dimension_lines()).cache()
            return dims.validate_dimensions(entries) if validate else entries
        return self._memo(f"dimension_entries_{validate}", build)

    # -- layers ---------------------------------------------------------------

    def positions(self) -> DataFrame:
        return self._memo("positions", lambda: landing.distinct_positions(self.landed()))

    def lines(self) -> DataFrame:
        """Every distinct position with parse outcome, fields and hit time.

        Written once (the parsed layer with its outcome) so the layout regex
        runs once per line; later filters and projections read stored columns.
        """
        return self._memo("lines", lambda: self._persist("lines", lambda: without_parsed_text(
            add_hit_time(parse_lines(self._dealt(self.positions()))))))

    def _dealt(self, positions: DataFrame) -> DataFrame:
        """Deal the lines of an input that is read in fewer parts than there are cores to all cores; others stay where they are read."""
        cores = self.spark.sparkContext.defaultParallelism
        return positions.repartition(cores, *POSITION) if self.landed().rdd.getNumPartitions() < cores else positions

    def parsed(self) -> DataFrame:
        return self.lines().where("layout_ok").select(*PARSED_COLUMNS)

    def rejected(self) -> DataFrame:
        return rejected(self.lines())

    def detail(self) -> DataFrame:
        """Parsed lines with a valid time, plus calendar parts, district and source label."""
        def build():
            timed = self.lines().where(F.col("layout_ok") & F.col("time").isNotNull())
            return self.enriched(timed.select(*PARSED_COLUMNS, "time", *CALENDAR, "received_at"))
        return self._memo("detail", build)

    def enriched(self, timed: DataFrame) -> DataFrame:
        """Lines with a hit time, plus district and source label."""
        return locate_in_segments(timed, self.range_buckets()).withColumn("source", referer_source_label(F.col("referer")))

    def clean(self) -> DataFrame:
        """Successful hits (status below 400) with device and site section."""
        def plan():
            ok = self.detail().where(F.col("status").try_cast("int") < 400)
            with_device = classify_device_with(ok, self.agent_winners())
            with_topic = classify_topic(with_device, self.topic_rules())
            return with_topic.select(*CLEAN_COLUMNS, *CLEAN_EXTRAS)
        return self._memo("clean", lambda: self._persist("clean", plan))

    def time_dimension(self) -> DataFrame:
        return self._memo("time_dimension", lambda: measured(
            self._persist("time_dimension", lambda: dims.time_dimension(self.clean()))))

    def fact(self) -> DataFrame:
        """One row per clean hit with integer keys; also ``date`` and ``path`` for reports."""
        def build():
            keyed = dims.resolve_keys(self.clean(), self.dimension_entries(), self.time_dimension())
            return keyed.select(
                *FACT_COLUMNS[:8],
                referer_source_id(F.col("referer")).alias("source_id"),
                *FACT_COLUMNS[9:],
                "date", "path",
            )
        return self._memo("fact", build)

    def stored_fact(self) -> DataFrame:
        """The fact as a table by day, so that reports on some days read only those."""
        return self._memo("stored_fact", lambda: self._persist("fact_by_day", lambda: self.fact().select(*FACT_COLUMNS), by_day=True))

    def sessionized(self) -> DataFrame:
        """Clean hits with ``visit_no`` (see ``operators.visits.sessionize``)."""
        return self._memo("sessionized", lambda: sessionize(self.clean()))

    def visits(self) -> DataFrame:
        return self._memo("visits", lambda: visit_metrics(self.sessionized()).select(*VISIT_COLUMNS))

    # -- storage --------------------------------------------------------------

    def _persist(self, name: str, build, by_day: bool = False) -> DataFrame:
        """Write a layer, partitioned by day if asked, and read it back.

        With a ``shared`` folder (keyed by the input's fingerprint) a layer
        already built from the same input is read instead of rebuilt; a new
        layer is written to a fresh folder and only then named in a marker,
        so readers never see a half-written layer.
        """
        if self.shared:
            marker = f"{self.shared}/{name}.ready"
            ready = read_marker(self.spark, marker)
            if ready and path_exists(self.spark, f"{ready}/_SUCCESS"):
                # Day partitions are text; read as a table they would turn into numbers.
                return read_table(self.spark, ready, build().schema if by_day else None)
            plan = build()
            path = f"{self.shared}/{name}-{uuid.uuid4().hex}"
            (write_days if by_day else write_table)(plan, path)
            write_marker(self.spark, marker, path)
            return read_table(self.spark, path, plan.schema)
        plan = build()
        if not self.folder:
            return plan
        path = self.out(name)
        (write_days if by_day else write_table)(plan, path)
        return read_table(self.spark, path, plan.schema)
