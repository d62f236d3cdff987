"""Star-schema dimensions and key resolution.

Label dimensions (source, topic, device, location) come from the dimension
files; the time dimension numbers the calendar hours that have hits.  Fact
rows get integer keys by left joins on the label, so a hit is never dropped
and never doubled: every dimension is validated to map ids and labels one to
one before it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmart.session import checkpoint_root

TIME_KEYS = ["year", "month", "day", "hour"]


def dimension_conflicts(entries: DataFrame) -> DataFrame:
    """Per dimension: ids with several labels and labels with several ids."""
    ids = entries.groupBy("dimension", "id").agg(F.countDistinct("label").alias("n")).where("n > 1")
    labels = entries.groupBy("dimension", "label").agg(F.countDistinct("id").alias("n")).where("n > 1")
    return (
        ids.select("dimension", F.lit("id").alias("kind"), F.col("id").cast("string").alias("value"))
        .unionByName(labels.select("dimension", F.lit("label").alias("kind"), F.col("label").alias("value")))
    )


def validate_dimensions(entries: DataFrame) -> DataFrame:
    """Raise ``ValueError`` when a dimension repeats an id or a label with another partner."""
    bad = dimension_conflicts(entries).limit(20).collect()
    if bad:
        detail = ", ".join(f"{r['dimension']} {r['kind']} {r['value']!r}" for r in bad)
        raise ValueError(f"dimension maps an id or label to more than one partner: {detail}")
    return entries


def label_dimension(entries: DataFrame, dimension: str) -> DataFrame:
    """(id, label) of one dimension."""
    return entries.where(F.col("dimension") == dimension).select("id", "label")


def time_dimension(hits: DataFrame) -> DataFrame:
    """Number every calendar hour with a hit from 1 in calendar order.

    The distinct hours are aggregated first (partial aggregation keeps the
    shuffle to one row per hour and task); the numbering window then runs over
    at most one row per calendar hour.
    """
    hours = hits.select(*TIME_KEYS).where(F.col("year").isNotNull()).distinct()
    order = Window.orderBy(*TIME_KEYS)
    return hours.select(F.row_number().over(order).cast("int").alias("id"), *TIME_KEYS)


def numbered_labels(hits: DataFrame) -> DataFrame:
    """Distinct topic, device and district values numbered from 1 in code point order.

    (dimension, label, id).  Fallback values (raw request, agent or IP text)
    are included, so this grows with the data: the numbering is a rank over
    sorted distinct values, computed per dimension with a range-partitioned
    sort rather than a single-partition window.
    """
    values = hits.select(
        F.explode(F.array(
            F.struct(F.lit("topic").alias("dimension"), F.col("topic").alias("label")),
            F.struct(F.lit("device").alias("dimension"), F.col("device").alias("label")),
            F.struct(F.lit("location").alias("dimension"), F.col("district").alias("label")),
        )).alias("v")
    ).select("v.*").where(F.col("label").isNotNull()).distinct()
    return dense_number(values, ["dimension"], "label", "id")


def dense_number(df: DataFrame, group_cols: list[str], order_col: str, out_col: str) -> DataFrame:
    """Number rows 1, 2, ... per group in ascending ``order_col`` (values distinct per group).

    Scales past one partition: rows are range-partitioned and sorted, each
    partition counts its rows per group, and a running total of those small
    per-partition counts gives each partition its starting offset.  Nothing is
    gathered into one task or onto the driver.
    """
    checkpoint_root(df.sparkSession)
    # The checkpoint pins the range partitioning, so both uses below see the
    # same partition of every row.
    with_part = (
        df.repartitionByRange(*group_cols, order_col)
        .sortWithinPartitions(*group_cols, order_col)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part", *group_cols).orderBy(order_col)
    numbered = with_part.withColumn("_local", F.row_number().over(local))
    counts = with_part.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    return (
        numbered.join(F.broadcast(offsets), ["_part", *group_cols])
        .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(out_col))
    )


def extend_labels(existing: DataFrame, hits: DataFrame) -> DataFrame:
    """Upsert the topic, device and district values of ``hits`` into label dimensions.

    Existing entries keep their id.  New labels of a dimension are numbered after
    its largest id in code point order.  Returns (dimension, id, label, is_new);
    an ``is_new`` that ``existing`` already has is kept.
    """
    dims = ["topic", "device", "location"]
    current = existing.where(F.col("dimension").isin(dims)).select(
        "dimension", "id", "label", F.col("is_new") if "is_new" in existing.columns else F.lit(False).alias("is_new"))
    seen = hits.select(
        F.explode(F.array(
            F.struct(F.lit("topic").alias("dimension"), F.col("topic").alias("label")),
            F.struct(F.lit("device").alias("dimension"), F.col("device").alias("label")),
            F.struct(F.lit("location").alias("dimension"), F.col("district").alias("label")),
        )).alias("v")
    ).select("v.*").where(F.col("label").isNotNull()).distinct()
    new = seen.join(current.select("dimension", "label"), ["dimension", "label"], "left_anti")
    top = current.groupBy("dimension").agg(F.max("id").alias("_top"))
    numbered = dense_number(new, ["dimension"], "label", "_pos")
    added = (
        numbered.join(F.broadcast(top), "dimension", "left")
        .select("dimension", (F.coalesce("_top", F.lit(0)) + F.col("_pos")).cast("int").alias("id"), "label",
                F.lit(True).alias("is_new"))
    )
    return current.unionByName(added)


def resolve_keys(clean: DataFrame, entries: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add location_id, device_id, topic_id and time_id by left joins on label.

    Dimensions must be validated first; each join then matches at most one
    row, so the fact keeps exactly one row per clean hit.  Spark picks each join
    from the size of the dimension.
    """
    out = clean
    for dimension, label_col, key in (
        ("location", "district", "location_id"),
        ("device", "device", "device_id"),
        ("topic", "topic", "topic_id"),
    ):
        dim = label_dimension(entries, dimension).select(F.col("id").alias(key), F.col("label").alias(f"_{key}_label"))
        out = out.join(dim, out[label_col] == dim[f"_{key}_label"], "left").drop(f"_{key}_label")
    times = time_dim.select(F.col("id").alias("time_id"), *TIME_KEYS)
    return out.join(times, TIME_KEYS, "left")
