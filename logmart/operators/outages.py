"""Runs of failed probes in one long, time-ordered series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmart.operators.dimensions import dense_number


def failure_runs(probes: DataFrame) -> DataFrame:
    """One row per longest run of failed probes: outage_no, start_time, last_failure, recovered_at, failed_probes.

    ``probes`` has (time, file_name, line_no, failed) and is ordered by the
    first three.  Failures of one run share the success before them and the
    success after them.  Both are looked up within the hour; where an hour has
    none, they come from a scan over one summary row per hour, so the series
    itself is never sorted in one task.
    """
    staged = probes.select(F.struct("time", "file_name", "line_no").alias("at"), "failed",
                           F.date_trunc("hour", "time").alias("hour"))
    success = F.when(~F.col("failed"), F.col("at"))
    hours = staged.groupBy("hour").agg(F.min(success).alias("first_ok"), F.max(success).alias("last_ok"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.last("last_ok", ignorenulls=True).over(earlier).alias("ok_before_hour"),
                         F.last("first_ok", ignorenulls=True).over(later).alias("ok_after_hour"))
    within = Window.partitionBy("hour")
    failures = (
        staged.withColumn("before", F.last(success, ignorenulls=True).over(within.orderBy("at")))
        .withColumn("after", F.last(success, ignorenulls=True).over(within.orderBy(F.desc("at"))))
        .where("failed")
        .join(hours, "hour")
    )
    runs = failures.groupBy(F.coalesce("before", "ok_before_hour").alias("before"),
                            F.coalesce("after", "ok_after_hour").alias("after")).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("failed_probes"))
    return dense_number(runs, [], "start", "outage_no").select(
        "outage_no", F.col("start.time").alias("start_time"), F.col("end.time").alias("last_failure"),
        F.col("after.time").alias("recovered_at"), "failed_probes")
