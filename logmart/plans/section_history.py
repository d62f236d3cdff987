"""Names of site sections over time: each delivery of the topic dimension adds versions and never rewrites a name."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.session import read_marker, write_marker

VERSIONS = "topic_id int, label string, valid_from date, valid_to date"


class SectionNames:
    """The versions of every section's name, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _state(self) -> tuple[str, str]:
        """The last delivery's date and the table it left."""
        last, _, path = (read_marker(self.spark, f"{self.folder}/versions.ready") or "").partition(" ")
        return last, path

    def versions(self) -> DataFrame:
        """``topic_id, label, valid_from, valid_to``: from null covers all earlier dates, to null is the current name."""
        _, path = self._state()
        return self.spark.read.schema(VERSIONS).parquet(path) if path else self.spark.createDataFrame([], VERSIONS)

    def deliver(self, names: DataFrame, valid_from: datetime.date) -> None:
        """Take the dimension (``id, label``, ids unique) as it is from a date on.

        A changed name ends the id's version and starts a new one, and so does a name that
        returns; an id that is missing from the delivery ends.  Deliveries come in order of date: one that is not
        later than the last changes nothing.
        """
        last, _ = self._state()
        if last and valid_from.isoformat() <= last:
            return
        stored = self.versions()
        since = F.lit(valid_from)
        current = stored.where("valid_to is null")
        named = names.select(F.col("id").cast("int").alias("topic_id"), F.col("label").alias("new_label"))
        kept = current.join(named, "topic_id", "left").withColumn("valid_to", F.when(~F.col("label").eqNullSafe(F.col("new_label")), since)).drop("new_label")
        added = named.join(current.select("topic_id", F.col("label").alias("new_label")), ["topic_id", "new_label"], "left_anti")
        ids = stored.select("topic_id").distinct().withColumn("known", F.lit(True))
        added = added.join(ids, "topic_id", "left").select(
            "topic_id", F.col("new_label").alias("label"), F.when(F.col("known"), since).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        path = f"{self.folder}/versions-{uuid.uuid4().hex}"
        stored.where("valid_to is not null").unionByName(kept).unionByName(added).write.parquet(path)
        write_marker(self.spark, f"{self.folder}/versions.ready", f"{valid_from.isoformat()} {path}")

    def named_views(self, fact: DataFrame) -> DataFrame:
        """Each version with the views of ``fact`` (``topic_id, date``) on the days it covers, 0 if none."""
        daily = fact.where("topic_id is not null").groupBy(F.col("topic_id").alias("id"), "date").agg(F.count(F.lit(1)).alias("n"))
        covers = (F.col("id") == F.col("topic_id")) & (F.col("valid_from").isNull() | (F.col("date") >= F.col("valid_from"))) & (
            F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
        return self.versions().join(daily, covers, "left").groupBy("topic_id", "label", "valid_from", "valid_to").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("views"))
