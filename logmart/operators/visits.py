"""Visits: split each visitor's hits at idle gaps and measure them.

A visitor's hits are ordered by time; a hit starts a new visit when it is the
visitor's first or comes at least ``gap_ms`` (default 31 minutes) after the
previous hit.  Equal times share a visit and visits may cross midnight.

One visitor can own a large share of all hits (an uptime monitor), so the
ordered scan is never done over a whole visitor in one task.  Hits are cut
into (visitor, time bucket) slices; each slice is scanned locally, and the
slice boundaries are stitched with a second scan over one summary row per
slice.  Only the summaries are ordered per visitor, and their number is
bounded by the time span, not by the hit count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmart.functions.durations import format_minutes_seconds
from logmart.functions.times import utc_date

VISIT_GAP_MS = 1_860_000
SLICE_MS = 3_600_000


def with_slices(hits: DataFrame, time: str = "time", slice_ms: int = SLICE_MS) -> DataFrame:
    """Add ``_t`` (epoch ms) and the time slice ``_slice`` that ``sessionize`` scans by."""
    return hits.withColumn("_t", F.unix_millis(F.col(time))).withColumn("_slice", F.floor(F.col("_t") / slice_ms))


def sessionize(hits: DataFrame, visitor: str = "sessionid", time: str = "time",
               gap_ms: int = VISIT_GAP_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Add ``visit_no`` (1, 2, ... per visitor in time order) and ``gap_ms``.

    ``gap_ms`` is the time since the visitor's previous hit (null for the
    first).  Also keeps ``_slice`` and ``_t`` (epoch ms) for follow-up scans
    that reuse the same slicing.  Slices are ``slice_ms`` wide for every visitor,
    so a busy one spreads over as many tasks as it has slices.  Hits that have slices already keep them: a table
    stored in buckets of visitor and slice is not shuffled.
    """
    staged = hits if "_slice" in hits.columns else with_slices(hits, time, slice_ms)
    local = Window.partitionBy(visitor, "_slice").orderBy("_t")
    staged = staged.withColumn("_prev", F.lag("_t").over(local))
    staged = staged.withColumn(
        "_local_start", (F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") >= gap_ms)).cast("int")
    ).withColumn("_run", F.sum("_local_start").over(local))

    summary = staged.groupBy(visitor, "_slice").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum("_local_start").alias("_n_local")
    )
    by_slice = Window.partitionBy(visitor).orderBy("_slice")
    summary = (
        summary.withColumn("_prev_last", F.lag("_last").over(by_slice))
        .withColumn(
            "_first_start",
            (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") >= gap_ms)).cast("int"),
        )
        .withColumn("_starts", F.col("_n_local") + F.col("_first_start"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_starts").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(visitor, "_slice", "_prev_last", "_first_start", "_offset")
    )
    joined = staged.join(summary, [visitor, "_slice"])
    gap = F.when(
        F.col("_prev").isNotNull(), F.col("_t") - F.col("_prev")
    ).otherwise(F.col("_t") - F.col("_prev_last"))
    visit_no = (F.col("_offset") + F.col("_first_start") + F.col("_run")).cast("int")
    return joined.select(
        *[c for c in hits.columns if c not in ("_slice", "_t")], visit_no.alias("visit_no"), gap.cast("bigint").alias("gap_ms"), "_slice", "_t"
    )


def visit_metrics(sessionized: DataFrame, visitor: str = "sessionid", time: str = "time") -> DataFrame:
    """One row per (visitor, visit_no): start_time, end_time, step_length, duration_ms, time_length.

    Partial aggregation folds a long visit inside each task before the shuffle.
    """
    visits = sessionized.groupBy(visitor, "visit_no").agg(
        F.min(time).alias("start_time"),
        F.max(time).alias("end_time"),
        F.count(F.lit(1)).cast("int").alias("step_length"),
    )
    duration = (F.unix_millis("end_time") - F.unix_millis("start_time")).cast("bigint")
    return visits.withColumn("duration_ms", duration).withColumn(
        "time_length", format_minutes_seconds(F.col("duration_ms"))
    )


def drop_last_visit(visits: DataFrame, visitor: str = "sessionid") -> DataFrame:
    """Visit rows without the last visit: a visitor with k >= 2 visits loses visit k.

    Visits per visitor are bounded by the time span over the 31-minute gap,
    so the per-visitor window is small even for the busiest visitor.
    """
    last = F.max("visit_no").over(Window.partitionBy(visitor))
    return visits.withColumn("_k", last).where((F.col("_k") == 1) | (F.col("visit_no") < F.col("_k"))).drop("_k")


def consecutive_pairs(sessionized: DataFrame, value: str, order: list[str],
                      visitor: str = "sessionid") -> DataFrame:
    """(from_value, to_value) for each pair of consecutive hits within a visit.

    Hits are ordered by ``_t`` and then ``order`` (a unique tie-break).  Pairs
    inside a slice come from a local scan; pairs that straddle two slices join
    the last hit of one slice to the first hit of the next non-empty slice.
    """
    keys = ["_t", *order]
    local = Window.partitionBy(visitor, "_slice").orderBy(*keys)
    inner = (
        sessionized.withColumn("_next_value", F.lead(value).over(local))
        .withColumn("_next_visit", F.lead("visit_no").over(local))
        .withColumn("_has_next", F.lead(F.lit(True)).over(local))
        .where(F.col("_has_next") & (F.col("_next_visit") == F.col("visit_no")))
        .select(F.col(value).alias("from_value"), F.col("_next_value").alias("to_value"))
    )
    rank = F.struct(*keys)
    payload = F.struct(F.col(value).alias("v"), F.col("visit_no").alias("visit"))
    ends = sessionized.groupBy(visitor, "_slice").agg(
        F.min_by(payload, rank).alias("_head"), F.max_by(payload, rank).alias("_tail")
    )
    by_slice = Window.partitionBy(visitor).orderBy("_slice")
    across = (
        ends.withColumn("_prev_tail", F.lag("_tail").over(by_slice))
        .where(F.col("_prev_tail").isNotNull() & (F.col("_prev_tail.visit") == F.col("_head.visit")))
        .select(F.col("_prev_tail.v").alias("from_value"), F.col("_head.v").alias("to_value"))
    )
    return inner.unionByName(across)


def peak_concurrency(visits: DataFrame) -> DataFrame:
    """Per UTC date: ``peak_visits``, the most visits under way at one moment, and ``peak_time``, the first such moment.

    A visit (``start_time, end_time``) is under way at both of its ends and on every date between
    them.  Visits are folded to one change per moment before the running count, so a date's window
    holds at most two rows per second, as hit times are whole seconds.
    """
    days = F.explode(F.sequence(utc_date(F.col("start_time")), utc_date(F.col("end_time"))))
    dated = visits.select("start_time", "end_time", days.alias("date"))
    begins = F.greatest(F.unix_micros("start_time"), F.unix_date("date") * F.lit(86_400_000_000))
    ends = F.unix_micros("end_time") + 1
    change = F.explode(F.array(F.struct(begins.alias("at"), F.lit(1).alias("n")), F.struct(ends.alias("at"), F.lit(-1).alias("n"))))
    changes = dated.select("date", change.alias("c")).groupBy("date", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n"))
    running = changes.withColumn("open", F.sum("n").over(Window.partitionBy("date").orderBy("at")))
    return running.groupBy("date").agg(F.max("open").alias("peak_visits"), F.max_by("at", F.struct("open", -F.col("at"))).alias("at")).select(
        "date", "peak_visits", F.timestamp_micros("at").alias("peak_time"))
