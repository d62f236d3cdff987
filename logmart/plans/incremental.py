"""Incremental fact load: landed batches in ascending batch_id, resumable.

Progress is a small table holding the last committed batch.  Each step takes
the next range of batches, keeps the first landed copy of each position,
drops positions consumed by earlier steps (an anti-join that reads only the
file days of the step), extends the time dimension without renumbering, and
writes the new fact rows into their day partitions.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmart.functions.referers import referer_source_id
from logmart.operators import dimensions as dims
from logmart.session import path_exists, work_folder
from logmart.plans.layers import FACT_COLUMNS, Warehouse
from logmart.sources.landing import without_positions
from logmart.sources.tables import DAY_PARTITIONS, read_table

PROGRESS_SCHEMA = T.StructType([T.StructField("last_batch", T.LongType()), T.StructField("step", T.LongType())])
FACT_FIELDS = [
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("ip", T.StringType()), T.StructField("sessionid", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("location_id", T.IntegerType()),
    T.StructField("device_id", T.IntegerType()), T.StructField("topic_id", T.IntegerType()),
    T.StructField("source_id", T.IntegerType()), T.StructField("time_id", T.IntegerType()),
    T.StructField("year", T.StringType()), T.StructField("month", T.StringType()), T.StructField("day", T.StringType()),
]
STEP = T.StructField("step", T.LongType())
FACT_SCHEMA = T.StructType(FACT_FIELDS + [STEP])
TIME_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("year", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()), T.StructField("hour", T.IntegerType()), STEP,
])
SEEN_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("file_day", T.StringType()), STEP,
])


def file_day(file_name) -> F.Column:
    """The yyyyMMdd of an ``access-yyyyMMddHH.log`` file name (``none`` when absent).

    Every copy of a line position shares its file name, so positions are
    partitioned by this day and a new step only reads the days it touches.
    """
    day = F.regexp_extract(file_name, r"access-([0-9]{8})[0-9]{2}\.log$", 1)
    return F.when(day != "", day).otherwise(F.lit("none"))


class IncrementalFact:
    """Resumable fact load over ``source`` with its state in ``folder``.

    Every attempt at a step has a number of its own and writes only its own
    partitions (``step=<number>``) of three tables: the fact (by day), the
    positions it consumed (by file day) and the time-dimension hours it added.
    The progress record is appended last, and only recorded steps are ever read,
    so what a stopped attempt left behind counts for nothing, whatever batches
    the next attempt covers.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str):
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = folder.rstrip("/")

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{name}")

    def last_committed(self) -> int | None:
        """The last batch whose lines are in the fact, or None before the first commit."""
        if not self._exists("progress"):
            return None
        row = read_table(self.spark, f"{self.folder}/progress", PROGRESS_SCHEMA).agg(F.max("last_batch")).first()
        return row[0]

    def _table(self, name: str, schema: T.StructType, also: int | None = None) -> DataFrame | None:
        """The rows of all recorded steps, and of the attempt ``also``."""
        if not self._exists(name):
            return None
        df = read_table(self.spark, f"{self.folder}/{name}", schema)
        recorded = self.spark.createDataFrame([(also,)], "step long")
        if self._exists("progress"):
            recorded = recorded.union(read_table(self.spark, f"{self.folder}/progress", PROGRESS_SCHEMA).select("step"))
        return df.join(recorded.distinct(), "step", "left_semi")

    def fact(self) -> DataFrame:
        """The loaded fact: every committed step's rows."""
        table = self._table("fact", FACT_SCHEMA)
        if table is None:
            return self.spark.createDataFrame([], T.StructType(FACT_FIELDS))
        return table.select(*FACT_COLUMNS)

    def time_dimension(self) -> DataFrame:
        table = self._table("time_dimension", TIME_SCHEMA)
        if table is None:
            return self.spark.createDataFrame([], TIME_SCHEMA).drop("step")
        return table.drop("step")

    def pending_batches(self) -> DataFrame:
        """Distinct batch ids after the last committed one, ascending."""
        landed = Warehouse(self.spark, self.source).landed()
        last = self.last_committed()
        ids = landed.select("batch_id").distinct()
        if last is not None:
            ids = ids.where(F.col("batch_id") > F.lit(last))
        return ids.orderBy("batch_id")

    def step(self, up_to_batch: int) -> None:
        """Load every batch after the last committed one up to ``up_to_batch``."""
        last = self.last_committed()
        attempt = time.time_ns()
        landed = Warehouse(self.spark, self.source).landed().where(F.col("batch_id") <= F.lit(up_to_batch))
        if last is not None:
            landed = landed.where(F.col("batch_id") > F.lit(last))
        step_folder = f"{self.folder}/steps/{attempt}"
        wh = Warehouse(self.spark, self.source, step_folder, landed=landed)
        day = file_day(F.col("file_name"))
        earlier = self._table("seen", SEEN_SCHEMA)
        if earlier is not None:
            # Calendar days of the files in this step: a short list that prunes the position table.
            days = [r[0] for r in landed.select(day).distinct().collect()]
            wh.use("positions", without_positions(wh.positions(), earlier.where(F.col("file_day").isin(days))))
        fresh = wh.lines().select("file_name", "line_no", day.alias("file_day"))
        clean = wh.clean()
        times = self._extend_time_dimension(clean, attempt)
        keyed = dims.resolve_keys(clean, wh.dimension_entries(), times)
        new_rows = keyed.select(
            *FACT_COLUMNS[:8], referer_source_id(F.col("referer")).alias("source_id"), *FACT_COLUMNS[9:],
            F.lit(attempt).cast("bigint").alias("step"))
        (new_rows.hint("rebalance", *DAY_PARTITIONS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*DAY_PARTITIONS, "step")
         .parquet(f"{self.folder}/fact"))
        (fresh.withColumn("step", F.lit(attempt).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_day", "step")
         .parquet(f"{self.folder}/seen"))
        self.spark.createDataFrame([(up_to_batch, attempt)], PROGRESS_SCHEMA).write.mode("append").parquet(
            f"{self.folder}/progress")

    def _extend_time_dimension(self, clean: DataFrame, step: int) -> DataFrame:
        """Add hours not yet in the time dimension with ids after the current maximum."""
        hours = clean.select(*dims.TIME_KEYS).distinct()
        current = self._table("time_dimension", TIME_SCHEMA)
        top = 0
        new = hours
        if current is not None:
            new = hours.join(current.select(*dims.TIME_KEYS), dims.TIME_KEYS, "left_anti")
            top = current.agg(F.max("id")).first()[0] or 0
        numbered = dims.time_dimension(new).select(
            (F.col("id") + F.lit(top)).cast("int").alias("id"), *dims.TIME_KEYS, F.lit(step).cast("bigint").alias("step"))
        (numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("step")
         .parquet(f"{self.folder}/time_dimension"))
        return self._table("time_dimension", TIME_SCHEMA, also=step).drop("step")

    def next_step_end(self, batches_per_step: int) -> int | None:
        """The batch id that closes the next step, or None when nothing is pending."""
        return self.pending_batches().limit(batches_per_step).agg(F.max("batch_id")).first()[0]

    def run(self, batches_per_step: int, max_steps: int | None = None) -> int:
        """Load pending batches ``batches_per_step`` at a time; stop after ``max_steps`` steps."""
        steps = 0
        while max_steps is None or steps < max_steps:
            end = self.next_step_end(batches_per_step)
            if end is None:
                break
            self.step(end)
            steps += 1
        return steps


def resume_fact_load(spark: SparkSession, source: str, steps: int = 2) -> DataFrame:
    """Load the fact in batch order over several resumable steps; returns the final fact.

    The run stops after the first step and resumes from the recorded progress,
    as a restarted job would.
    """
    loader = IncrementalFact(spark, source, work_folder(spark, "resume_fact_load"))
    total = loader.pending_batches().count()
    per_step = max(1, -(-total // steps))
    loader.run(per_step, max_steps=1)
    IncrementalFact(spark, source, loader.folder).run(per_step)
    return loader.fact().select(*FACT_COLUMNS)
