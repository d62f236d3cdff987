"""Lookup tables with a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def measured(df: DataFrame) -> DataFrame:
    """Cache ``df`` whole, so that the planner knows its bytes before it joins it.

    Spark then broadcasts the table below ``spark.sql.autoBroadcastJoinThreshold``
    and shuffles both sides above it; no hint overrides that choice.
    """
    cached = df.cache()
    cached.count()
    return cached
