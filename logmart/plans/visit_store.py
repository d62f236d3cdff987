"""Visits kept current from daily arrivals.

The store holds changes, never whole copies: each load writes the visits it made
or extended and names the stored visits they replace.  Only visitors with new
hits are looked at.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmart.functions.durations import format_minutes_seconds
from logmart.functions.times import utc_date
from logmart.operators.visits import VISIT_GAP_MS
from logmart.plans.jobs import warehouse
from logmart.plans.layers import VISIT_COLUMNS
from logmart.session import path_exists, work_folder

CHANGES = ("sessionid string, start_time timestamp, end_time timestamp, step_length int, replaced boolean, new_hits long, "
           "earlier_visits long, attempt long")
LOADS = "load string, hits long, new_visits long, extended_visits long, joined_visits long, visits long, attempt long"


class VisitStore:
    """A stored table of visits in ``folder`` that takes hits load by load.  Loads are named, and come in order of their names.

    Every attempt at a load writes a partition of its own and is recorded last; only
    recorded ones are ever read, so a stopped load leaves nothing behind that counts.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = VISIT_GAP_MS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.gap_ms = gap_ms

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def loads(self) -> DataFrame:
        """One row per finished load: ``load, hits, new_visits, extended_visits, joined_visits, visits``."""
        return self._read("loads", LOADS).drop("attempt")

    def _current(self) -> DataFrame:
        """Stored visits that no later load has replaced; a visit only ever grows, so none comes back."""
        changes = self._read("changes", CHANGES).join(self._read("loads", LOADS).select("attempt"), "attempt", "left_semi")
        return changes.groupBy("sessionid", "start_time", "end_time", "step_length").agg(
            F.max("replaced").alias("replaced")).where("not replaced").drop("replaced")

    def visits(self) -> DataFrame:
        """All visits of the hits loaded so far, numbered per visitor, with their length."""
        number = F.row_number().over(Window.partitionBy("sessionid").orderBy("start_time"))
        length = F.unix_millis("end_time") - F.unix_millis("start_time")
        return self._current().withColumns({"visit_no": number, "duration_ms": length}).withColumn(
            "time_length", format_minutes_seconds(F.col("duration_ms"))).select(*VISIT_COLUMNS)

    def load(self, name: str, hits: DataFrame) -> None:
        """Add the hits (``sessionid, time``) of one load, such as a date of arrival; a finished load is not repeated.

        Hits are first folded to spans shorter than the gap, so that a busy visitor is a few rows, and then
        merged with the visitor's stored visits.
        """
        last = self._read("loads", LOADS).agg(F.max_by(F.struct("load", "visits"), "load")).first()[0]
        if last and name <= last.load:
            return
        attempt = time.time_ns()
        span = F.floor(F.unix_millis("time") / self.gap_ms)
        fresh = hits.groupBy("sessionid", span.alias("span")).agg(
            F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).cast("int").alias("step_length")).drop("span")
        known = self._current().join(fresh.select("sessionid").distinct(), "sessionid", "left_semi")
        self._merged(fresh, known).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(f"{self.folder}/changes")

        # An empty load leaves no file, so the schema is given.
        made = self._read("changes", CHANGES).where((F.col("attempt") == attempt) & ~F.col("replaced"))
        found = made.agg(
            F.coalesce(F.sum("new_hits"), F.lit(0)).alias("hits"), F.count_if(F.col("earlier_visits") == 0).alias("new"),
            F.count_if(F.col("earlier_visits") > 0).alias("extended"),
            F.coalesce(F.sum(F.greatest(F.col("earlier_visits") - 1, F.lit(0))), F.lit(0)).alias("joined")).first()
        total = (last.visits if last else 0) + found.new - found.joined
        self.spark.createDataFrame([(name, found.hits, found.new, found.extended, found.joined, total, attempt)], LOADS).coalesce(
            1).write.mode("append").parquet(f"{self.folder}/loads")

    def _merged(self, fresh: DataFrame, known: DataFrame) -> DataFrame:
        """Visits with new hits, and the stored visits that they replace.

        The window orders a visitor's visits, of which there are at most as many as gaps fit into the time covered.
        """
        both = fresh.withColumn("is_new", F.lit(True)).unionByName(known.withColumn("is_new", F.lit(False)))
        order = Window.partitionBy("sessionid").orderBy("start_time", "end_time")
        before = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce(F.unix_millis("start_time") - F.unix_millis(before) >= self.gap_ms, F.lit(True))
        runs = both.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        old = F.struct("start_time", "end_time", "step_length", F.lit(True).alias("replaced"), F.lit(0).cast("long").alias("new_hits"),
                       F.lit(0).cast("long").alias("earlier_visits"))
        visits = runs.groupBy("sessionid", "run").agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("step_length").cast("int").alias("step_length"),
            F.coalesce(F.sum(F.when(F.col("is_new"), F.col("step_length"))), F.lit(0)).alias("new_hits"),
            F.collect_list(F.when(~F.col("is_new"), old)).alias("earlier")).where("new_hits > 0")
        new = F.struct("start_time", "end_time", "step_length", F.lit(False).alias("replaced"), "new_hits",
                       F.size("earlier").cast("long").alias("earlier_visits"))
        return visits.select("sessionid", F.explode(F.concat(F.array(new), "earlier")).alias("visit")).select("sessionid", "visit.*")


def refresh_visits_daily(spark: SparkSession, source: str) -> DataFrame:
    """Load the clean hits into a visit store by date of arrival; returns what each load changed."""
    folder = work_folder(spark, "refresh_visits_daily")
    hits = warehouse(spark, source, "refresh_visits_daily").clean().select(utc_date(F.col("received_at")).alias("load_date"), "sessionid", "time")
    hits.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    store = VisitStore(spark, folder)
    for row in arrivals.select("load_date").distinct().orderBy("load_date").collect():  # one row per date
        store.load(row.load_date.isoformat(), arrivals.where(F.col("load_date") == row.load_date))
    return store.loads().select(F.col("load").cast("date").alias("load_date"), "hits", "new_visits", "extended_visits", "joined_visits", "visits")
