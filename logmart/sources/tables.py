"""Sinks: whole-table replace, day-partition replace, CSV export and JDBC.

Tables are Parquet folders.  A whole-table write replaces the folder; a
day-partitioned write replaces only the (year, month, day) partitions present
in the input, leaving other days as they were.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmart.session import mounted_path, remove_folder

DAY_PARTITIONS = ["year", "month", "day"]

# What each storage format needs so that every text and time comes back exactly.
# CSV writes null as U+FFFF, which Unicode sets aside as no character, so that it differs from every text.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "multiLine": "false"},
    "csv": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "escape": '"', "multiLine": "true", "nullValue": "\uffff",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxRecordsPerFile": "1000000"},
}


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a whole table; ``overwrite`` replaces it, ``append`` adds rows."""
    df.write.mode(mode).parquet(path)


def write_days(df: DataFrame, path: str, partitions: list[str] = DAY_PARTITIONS) -> None:
    """Replace only the day partitions present in ``df``.

    Every task writes the days it has, so no row is moved for the write and a busy
    day never lands in one task.  Logs come in order of time: a task has few days.

    ``df`` may be read from the table itself: Spark replaces days only once all rows are written.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def append_days(df: DataFrame, path: str, key: list[str]) -> None:
    """Add rows to their day partitions, leaving out those whose ``key`` the table already has on that day.

    Stored files stay as they are, and only the keys of the days in ``df`` are read, so
    repeating an append changes nothing.
    """
    known = same_days(read_table(df.sparkSession, path, df.schema), df).select(*DAY_PARTITIONS, *key).hint("merge")  # keys are far larger in memory than on disk
    fresh = df.join(known, [*DAY_PARTITIONS, *key], "left_anti").select(*df.columns)
    fresh.hint("rebalance", *DAY_PARTITIONS).write.mode("append").partitionBy(*DAY_PARTITIONS).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by this module.

    Pass the schema for day-partitioned tables so that month ``"03"`` stays
    text instead of being inferred as the integer 3.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_days(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """The stored rows of the days that ``written`` has; days left by earlier runs stay out."""
    stored = read_table(spark, path, written.schema)
    return same_days(stored, written)


def same_days(stored: DataFrame, written: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``stored`` whose day occurs in ``written``, with ``columns`` (those of ``written``)."""
    # At most one row per calendar day: sent to every task, so that stored rows stay where they are read.
    days = F.broadcast(written.select(*DAY_PARTITIONS).distinct())
    return stored.join(days, DAY_PARTITIONS, "left_semi").select(*(columns or written.columns))


def save_named(df: DataFrame, name: str, root: str, by_day: bool = False) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` (``database.table``) and read it back by name.

    A missing database or table is created, its files under ``root``; a table
    that exists keeps its place.  With ``by_day`` only the days of ``df`` are
    replaced and returned, else the whole table is.
    """
    spark = df.sparkSession
    database, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
    layout = f"PARTITIONED BY ({', '.join(DAY_PARTITIONS)})" if by_day else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {layout} "
              f"LOCATION '{root}/{database}/{table}'")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    if by_day:
        write_days(df, location)
        spark.catalog.recoverPartitions(name)
    else:
        write_table(df, location)
    spark.catalog.refreshTable(name)
    stored = spark.table(name)
    return same_days(stored, df) if by_day else stored.select(*df.columns)


def save_as(df: DataFrame, name: str, root: str, format: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as the catalog table ``name`` (``database.table``) in a storage format, and read it back by name.

    ``mode`` is ``overwrite``, which replaces the table whatever format it had, or ``append``, which
    needs the table's own format.  A missing database or table is created, its files under ``root``.
    Formats are those of ``FORMAT_OPTIONS``; a CSV file with line breaks in its texts can't be split, so files are kept small.
    """
    if format not in FORMAT_OPTIONS or mode not in ("overwrite", "append"):
        raise ValueError(f"unknown format or mode: {format}, {mode}")
    spark = df.sparkSession
    database, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    df.write.format(format).options(**FORMAT_OPTIONS[format]).mode(mode).option("path", f"{root}/{database}/{table}").saveAsTable(name)
    return spark.table(name).select(*df.columns)


@contextmanager
def staged(df: DataFrame, path: str) -> Iterator[DataFrame]:
    """``df`` as written to a folder of its own beside ``path``, so that the table there can be replaced by rows read from it.

    The folder is removed when the block ends well.  If it fails, the rows of a half-replaced table are still there.
    """
    folder = f"{path}-staged-{uuid.uuid4().hex}"
    write_table(df, folder)
    yield read_table(df.sparkSession, folder, df.schema)
    remove_folder(df.sparkSession, folder)


def rewrite_days(df: DataFrame, path: str, days: DataFrame) -> None:
    """Replace the listed ``days`` of the table at ``path`` by ``df``, which may be read from that table.

    A listed day without rows in ``df`` is left empty; other days stay as they are.
    """
    # One row per calendar day at most, found while the old rows are still there.
    filled = df.select(*DAY_PARTITIONS).distinct()
    emptied = days.select(*DAY_PARTITIONS).distinct().join(filled, DAY_PARTITIONS, "left_anti").collect()
    write_days(df, path)
    nothing = df.sparkSession.createDataFrame([], df.drop(*DAY_PARTITIONS).schema)
    for day in emptied:
        folder = "/".join(f"{part}={day[part]}" for part in DAY_PARTITIONS)
        write_table(nothing, f"{path}/{folder}")


def save_bucketed(df: DataFrame, name: str, root: str, keys: list[str], order: list[str], buckets: int) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` (``database.table``) in ``buckets`` buckets of ``keys``, sorted by ``order``.

    Joins, windows and aggregations by these keys then read the table without shuffling it.  The table is replaced.
    """
    spark = df.sparkSession
    database, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    df.repartition(buckets, *keys).write.mode("overwrite").option("path", f"{root}/{database}/{table}").bucketBy(
        buckets, *keys).sortBy(*order).saveAsTable(name)
    return spark.table(name)


def export_csv(df: DataFrame, path: str, files: int = 1) -> None:
    """Export as comma-separated, uncompressed text with a header, replacing the folder.

    ``files=1`` gives the single file downstream tools expect.  On a mounted file system many tasks write
    it, each at its own place; other stores take a file from one writer only, so raise ``files`` there for large facts.
    """
    folder = mounted_path(df.sparkSession, path)
    if files == 1 and folder:
        _export_one_file(df, path, folder)
        return
    out = df.coalesce(files) if files == 1 else df.repartition(files)
    out.write.mode("overwrite").option("header", True).option("compression", "none").csv(path)


def _export_one_file(df: DataFrame, path: str, folder: str, rows_per_part: int = 500_000) -> None:
    """Write the rows as parts without header, then copy every part to its place behind the header of one file."""
    spark = df.sparkSession
    staged = f"-parts-{uuid.uuid4().hex}"
    df.write.option("compression", "none").option("maxRecordsPerFile", rows_per_part).csv(path + staged)
    spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").option("header", True).option("compression", "none").csv(path)
    (target,) = Path(folder).glob("part-*.csv")
    # The checksum that Spark has just stored is that of the header alone.
    target.with_name(f".{target.name}.crc").unlink(missing_ok=True)
    places, end = [], target.stat().st_size
    for part in sorted(Path(folder + staged).glob("part-*.csv")):
        places.append((str(part), end))
        end += part.stat().st_size

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as rows, open(target, "r+b") as file:
            file.seek(place[1])
            shutil.copyfileobj(rows, file)

    if places:
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    remove_folder(spark, path + staged)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Publish to a serving database table; ``overwrite`` by default so reruns do not duplicate."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=properties or {})


class Serving:
    """Where published tables go: a JDBC database or a folder of Parquet tables.

    ``Serving.jdbc(url, properties)`` publishes to a relational database (the
    driver class must be on the classpath); ``Serving.folder(path)`` keeps
    each serving table as a Parquet folder.
    """

    def __init__(self, url: str | None = None, folder: str | None = None,
                 properties: dict[str, str] | None = None):
        if (url is None) == (folder is None):
            raise ValueError("give exactly one of a JDBC url or a folder")
        self.url = url
        self.root = folder.rstrip("/") if folder else None
        self.properties = properties or {}

    @classmethod
    def jdbc(cls, url: str, properties: dict[str, str] | None = None) -> "Serving":
        return cls(url=url, properties=properties)

    @classmethod
    def folder(cls, path: str) -> "Serving":
        return cls(folder=path)

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Replace (default) or append to one serving table."""
        if self.url:
            write_jdbc(df, self.url, table, mode, self.properties)
        else:
            df.write.mode(mode).parquet(f"{self.root}/{table}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.url:
            return read_jdbc(spark, self.url, table, self.properties)
        return spark.read.parquet(f"{self.root}/{table}")
