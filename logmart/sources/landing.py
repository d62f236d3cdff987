"""The landed access log: raw lines as the servers deliver them, in batches.

A line can land more than once (a redelivery keeps file name, line number and
text, with a later arrival and another batch).  Each (file_name, line_no) is
one line of one file, so every job first reduces the landing to one row per
position.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmart.operators.marks import MARK_BITS, with_mark
from logmart.session import path_exists, work_folder

LANDED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

POSITION = ["file_name", "line_no"]

# Raw lines are the largest tables by far, and long texts that resemble each other: zstd stores them smaller than Parquet's default.
LINE_CODEC = "zstd"

def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed lines with the declared schema (no inference)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def mark_repeated(landed: DataFrame, bits: int = MARK_BITS, seen: DataFrame | None = None) -> DataFrame:
    """Add ``_repeated``: true for every line whose position landed more than once or is in ``seen``, and for a few others.

    The hashes of repeated positions are found without any text and marked in a bitmap of ``bits`` bits, 8 MiB
    by default, which every task gets.  A line whose bit happens to be set is marked too.
    """
    hashes = landed.select(F.xxhash64(*POSITION).alias("hash"))
    if seen is not None:
        hashes = hashes.union(seen.select(F.xxhash64(*POSITION)))
    repeated = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return with_mark(landed, "_repeated", POSITION, repeated, bits)


def distinct_positions(landed: DataFrame, bits: int = MARK_BITS, seen: DataFrame | None = None) -> DataFrame:
    """One row per (file_name, line_no) that is not in ``seen``: the first landed copy.

    The first copy is the one of the lowest batch, then the earliest arrival,
    then the lowest text in code point order, null last.

    Few positions land more than once, so only lines that ``mark_repeated`` marks are shuffled; one
    marked by chance comes out as it was.
    """
    checked = mark_repeated(landed, bits, seen)
    columns = [*POSITION, "line", "batch_id", "received_at"]
    first = F.struct("batch_id", "received_at", F.col("line").isNull().alias("empty"), "line")
    copies = checked.where("_repeated").groupBy(*POSITION).agg(F.min(first).alias("first")).select(
        *POSITION, *[F.col(f"first.{c}").alias(c) for c in columns[2:]])
    if seen is not None:
        copies = without_positions(copies, seen).select(*columns)
    return checked.where("not _repeated").select(*columns).union(copies)


def without_positions(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """The ``lines`` whose position is not in ``seen``.

    Both sides are shuffled.  Stored positions take a byte or two each on disk but a hundred in memory, so
    a table that looks small enough to broadcast would not fit.
    """
    return lines.join(seen.select(*POSITION).hint("merge"), POSITION, "left_anti")


def number_lines(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """``file_name, line_no, line`` of raw log files; a line's number (from 1) is its place in its file.

    A line ends at a line feed, a carriage return, or both.  Large files are read in
    parts by many tasks: each line first gets its place within its part, and the line counts
    of the parts before it, one small row per part, are added.
    """
    staged = f"{work_folder(spark, 'raw_lines')}/lines"
    # Ids grow by one from line to line of a part, as one task reads it from start to end.
    spark.read.text(files).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).write.option("compression", LINE_CODEC).parquet(staged)
    lines = spark.read.parquet(staged)
    parts = lines.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("file_name", "part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("offset"))
    offsets.write.parquet(f"{staged}_offsets")
    return lines.join(spark.read.parquet(f"{staged}_offsets"), ["file_name", "part"]).select(
        "file_name", (F.col("place") + F.col("offset")).alias("line_no"), "line")


def land_log_files(spark: SparkSession, path: str, table: str, batch_id: int) -> None:
    """Append the lines of raw log files to the landed table as one delivery.

    Files that the table already has are left out, so a repeated run adds nothing.
    ``received_at`` is the landing time.
    """
    files = {urlsplit(name)[1:3]: unquote(name) for name in spark.read.text(path).inputFiles()}
    if path_exists(spark, table):
        for r in read_landed(spark, table).select("file_name").distinct().collect():
            files.pop(urlsplit(r.file_name)[1:3], None)
    if not files:
        return
    number_lines(spark, sorted(files.values())).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "file_name", "line_no", F.current_timestamp().alias("received_at"), "line",
    ).write.mode("append").option("compression", LINE_CODEC).parquet(table)
