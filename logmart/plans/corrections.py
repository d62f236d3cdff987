"""Corrections of stored layers: erase visitors, and restate site sections after a change of rules.

Only days with an affected row are rewritten, and repeating a correction changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmart.operators.dimensions import label_dimension
from logmart.operators.enrich import classify_topic
from logmart.operators.marks import with_keys, with_mark, without_keys
from logmart.plans.jobs import enrich, ingest, store_fact
from logmart.plans.layers import CLEAN_COLUMNS, DETAIL_COLUMNS, FACT_COLUMNS, POSITION, Warehouse
from logmart.sources.tables import DAY_PARTITIONS, read_table, rewrite_days, same_days, staged, write_days, write_table

# Layers that are stored by day, with their columns.
DAILY_LAYERS = {"detail": DETAIL_COLUMNS, "clean": CLEAN_COLUMNS, "fact": FACT_COLUMNS}


def store_layers(wh: Warehouse) -> None:
    """Store the parsed layer and the quarantine as whole tables, and detail, clean detail and fact by day, all under the warehouse's folder."""
    ingest(wh)
    write_table(wh.rejected(), wh.out("quarantine"))
    enrich(wh)
    store_clean_days(wh)
    store_fact(wh)


def store_clean_days(wh: Warehouse) -> None:
    write_days(wh.clean().select(*CLEAN_COLUMNS), wh.out("clean"))


def stored_days(wh: Warehouse, layer: str) -> DataFrame:
    """A layer that is stored by day, as it is now."""
    plan = {"detail": wh.detail, "clean": wh.clean, "fact": wh.fact}[layer]()
    return read_table(wh.spark, wh.out(layer), plan.select(*DAILY_LAYERS[layer]).schema)


def _date() -> Column:
    return F.concat_ws("-", *DAY_PARTITIONS).cast("date")


def erase_visitors(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the visitors of ``requests`` (``sessionid``) from the five stored layers of ``store_layers``.

    A row goes when its visitor is exactly a requested one; a quarantined line, when any of its pieces
    between white space is.  Returns ``layer, date, erased_rows, left_rows`` for every date a layer had
    (null for parsed lines and quarantine), also for dates that lost all rows.  Null requests ask for nothing.

    The landed log itself, and working copies that jobs derive from it, are not touched: erase there first,
    and later runs build their copies anew.
    """
    wanted = requests.where("sessionid is not null").select("sessionid").distinct().cache()
    pieces = F.explode(F.split("line", r"\s+")).alias("sessionid")
    counts = []
    for layer in ("parsed", "quarantine"):
        stored = read_table(wh.spark, wh.out(layer))
        if layer == "quarantine":
            gone = with_keys(stored.select(*POSITION, pieces), wanted, ["sessionid"]).select(*POSITION).distinct()
            kept = without_keys(stored, gone, POSITION)
        else:
            gone = with_keys(stored.select("sessionid"), wanted, ["sessionid"])
            kept = without_keys(stored, wanted, ["sessionid"])
        before = stored.count()
        if not gone.isEmpty():
            with staged(kept, wh.out(layer)) as kept:
                write_table(kept, wh.out(layer))
        counts.append((layer, None, before, read_table(wh.spark, wh.out(layer)).count()))
    for layer in DAILY_LAYERS:
        stored = stored_days(wh, layer)
        before = {r["date"]: r["count"] for r in stored.groupBy(_date().alias("date")).count().collect()}
        # One row per calendar day at most, kept apart from the table that is about to change.
        found = with_keys(stored.select("sessionid", *DAY_PARTITIONS), wanted, ["sessionid"]).select(*DAY_PARTITIONS).distinct().collect()
        if found:
            days = wh.spark.createDataFrame(found, stored.select(*DAY_PARTITIONS).schema)
            rewrite_days(without_keys(same_days(stored, days, stored.columns), wanted, ["sessionid"]), wh.out(layer), days)
        left = {r["date"]: r["count"] for r in stored_days(wh, layer).groupBy(_date().alias("date")).count().collect()}
        counts += [(layer, date, n, left.get(date, 0)) for date, n in before.items()]
    wanted.unpersist()
    return wh.spark.createDataFrame([(layer, date, n - left, left) for layer, date, n, left in counts],
                                    "layer string, date date, erased_rows bigint, left_rows bigint")


def restate_sections(wh: Warehouse, rules: DataFrame) -> DataFrame:
    """Give the stored clean detail and fact the sections of corrected ``rules`` (``line_no, topic, prefix``).

    Returns ``date, old_topic, new_topic, hits`` for the hits that moved; all other columns and days stay.
    The fact is restated first: if a run is lost, the clean detail still shows what moved, and the next run completes it.
    """
    clean, fact = stored_days(wh, "clean"), stored_days(wh, "fact")
    sorted_anew = classify_topic(clean.withColumnRenamed("topic", "old_topic"), rules)
    path = wh.out("moved_hits")
    write_table(sorted_anew.where("topic <> old_topic").select(
        *POSITION, *DAY_PARTITIONS, "old_topic", F.col("topic").alias("new_topic")), path)
    moved = read_table(wh.spark, path, clean.select(*POSITION, *DAY_PARTITIONS, F.col("topic").alias("old_topic"), F.col("topic").alias("new_topic")).schema)
    days = moved.select(*DAY_PARTITIONS).distinct()
    ids = label_dimension(wh.dimension_entries(), "topic").select(F.col("id").alias("new_id"), F.col("label").alias("new_topic"))
    # Only hits that may have moved are joined with their new section.
    checked = with_mark(same_days(fact, days, fact.columns), "_moved", POSITION, moved.select(F.xxhash64(*POSITION).alias("hash")))
    keyed = moved.join(ids, "new_topic", "left").select(*POSITION, "new_topic", "new_id").hint("merge")
    topic_id = F.when(F.col("new_topic").isNotNull(), F.col("new_id")).otherwise(F.col("topic_id"))
    restated = checked.where("_moved").join(keyed, POSITION, "left").withColumn("topic_id", topic_id)
    rewrite_days(checked.where("not _moved").select(*fact.columns).union(restated.select(*fact.columns)), wh.out("fact"), days)
    topic = F.when(F.col("topic") != F.col("old_topic"), F.col("topic")).otherwise(F.col("old_topic"))
    rewrite_days(same_days(sorted_anew.withColumn("topic", topic), days, clean.columns), wh.out("clean"), days)
    return moved.groupBy(_date().alias("date"), "old_topic", "new_topic").agg(F.count(F.lit(1)).alias("hits"))
