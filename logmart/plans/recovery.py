"""Recovery of quarantined lines whose hit time has another layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.operators.parse import add_hit_time, rejected
from logmart.plans.jobs import enrich, warehouse
from logmart.plans.layers import DETAIL_COLUMNS, POSITION, Warehouse
from logmart.sources.tables import append_days, read_days, write_table

# The time layout of common web-server logs, such as 27/Mar/2024:21:45:15 +0800.
SERVER_LAYOUT = "dd/MMM/yyyy:HH:mm:ss Z"


def recover_times(wh: Warehouse, layout: str) -> DataFrame:
    """Add lines whose time is valid in ``layout`` to the stored detail layer; returns their rows as stored.

    The lines go into their day partitions by position: what is stored stays, and a repeated
    run adds nothing.  The bad-time quarantine keeps only the lines that are still unreadable.
    ``jobs.enrich`` replaces whole days, so recover again after it.
    """
    quarantined = wh.lines().where(F.col("layout_ok") & F.col("time").isNull())
    timed = add_hit_time(quarantined.drop("time", "date", "year", "month", "day", "hour"), layout)
    found = wh.enriched(timed.where("time is not null")).select(*DETAIL_COLUMNS)
    append_days(found, wh.out("detail"), POSITION)
    write_table(rejected(timed), wh.out("quarantine_time"))
    return read_days(wh.spark, wh.out("detail"), found).join(found.select(*POSITION), POSITION, "left_semi").select(*DETAIL_COLUMNS)


def recover_bad_time_lines(spark: SparkSession, source: str) -> DataFrame:
    """Detail rows recovered from lines with the time layout of common web-server logs."""
    wh = warehouse(spark, source, "recover_bad_time_lines")
    enrich(wh)
    return recover_times(wh, SERVER_LAYOUT)
