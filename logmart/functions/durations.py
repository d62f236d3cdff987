"""Duration functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_between(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end`` (timestamps)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000)


def format_minutes_seconds(ms: Column) -> Column:
    """Whole minutes then remaining whole seconds, unpadded, no hours: 4500000 -> ``75m0s``."""
    ms = ms.cast("bigint")
    return F.format_string("%dm%ds", F.floor(ms / 60000), F.floor((ms % 60000) / 1000))
