"""Layer jobs: ingest, enrich, clean, dimensions and the star fact.

Each job reads the input folder, writes its layer under the work folder and
returns the layer as written.  Whole tables are replaced; day-partitioned
tables replace only the days present in the input, and a job returns and
exports only those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.plans.layers import (
    CLEAN_COLUMNS,
    DETAIL_COLUMNS,
    FACT_COLUMNS,
    LAYERS_VERSION,
    PARSED_COLUMNS,
    Warehouse,
)
from logmart.session import input_fingerprint, work_folder
from logmart.sources.tables import export_csv, read_days, read_table, write_days, write_table


INPUT_TABLES = ["access_log", "ip_ranges", "agent_dictionary", "topic_rules", "dim_lines"]


def warehouse(spark: SparkSession, source: str, job: str) -> Warehouse:
    """A Warehouse over ``source`` writing under this job's work folder.

    Shared layers (parsed lines, clean hits, time dimension, IP segments) go
    to a folder keyed by the fingerprint of the input files, so jobs over an
    unchanged input read the layers instead of re-parsing the raw log.
    """
    fingerprint = input_fingerprint(spark, [f"{source.rstrip('/')}/{t}.parquet" for t in INPUT_TABLES])
    shared = f"{work_folder(spark, 'layers', source)}/{LAYERS_VERSION}-{fingerprint[:16]}"
    return Warehouse(spark, source, work_folder(spark, job, source), shared=shared)


def ingest(wh: Warehouse) -> DataFrame:
    """Parse every distinct position; write the parsed layer and the layout quarantine."""
    write_table(wh.parsed(), wh.out("parsed"))
    write_table(wh.rejected().where(F.col("reason") == "layout"), wh.out("quarantine_layout"))
    return read_table(wh.spark, wh.out("parsed"))


def enrich(wh: Warehouse) -> DataFrame:
    """Write the day-partitioned detail layer and the bad-time quarantine."""
    detail = wh.detail().select(*DETAIL_COLUMNS)
    write_days(detail, wh.out("detail"))
    write_table(wh.rejected().where(F.col("reason") == "bad_time"), wh.out("quarantine_time"))
    return read_days(wh.spark, wh.out("detail"), detail)


def clean(wh: Warehouse) -> DataFrame:
    """Write the clean detail table, replacing it."""
    write_table(wh.clean().select(*CLEAN_COLUMNS), wh.out("clean_detail"))
    return read_table(wh.spark, wh.out("clean_detail"))


def store_fact(wh: Warehouse) -> DataFrame:
    """Write the fact by day and return this input's days as written."""
    fact = wh.fact().select(*FACT_COLUMNS)
    write_days(fact, wh.out("fact"))
    return read_days(wh.spark, wh.out("fact"), fact)


def star_fact(wh: Warehouse, csv_files: int = 1) -> DataFrame:
    """Write the fact by day, export it as CSV, and return it as written."""
    stored = store_fact(wh)
    export_csv(stored, wh.out("fact_csv"), files=csv_files)
    return stored


def ingest_access_log(spark: SparkSession, source: str) -> DataFrame:
    """Parsed layer: one row per distinct line position whose line fits the layout."""
    return ingest(warehouse(spark, source, "ingest_access_log")).select(*PARSED_COLUMNS)


def rejected_log_lines(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine: positions that cannot become detail rows, with reason layout or bad_time."""
    wh = warehouse(spark, source, "rejected_log_lines")
    write_table(wh.rejected(), wh.out("quarantine"))
    return read_table(spark, wh.out("quarantine"))


def enrich_access_detail(spark: SparkSession, source: str) -> DataFrame:
    """Detail layer: parsed lines with time, calendar parts, district and source label."""
    return enrich(warehouse(spark, source, "enrich_access_detail"))


def clean_access_detail(spark: SparkSession, source: str) -> DataFrame:
    """Clean layer: successful hits with device class and site section."""
    return clean(warehouse(spark, source, "clean_access_detail"))


def load_star_fact(spark: SparkSession, source: str) -> DataFrame:
    """Star fact with integer keys, written by day and exported as one CSV file."""
    return star_fact(warehouse(spark, source, "load_star_fact"))


def build_time_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Time dimension: every calendar hour with a clean hit, numbered in calendar order."""
    wh = warehouse(spark, source, "build_time_dimension")
    write_table(wh.time_dimension().select("id", "year", "month", "day", "hour"), wh.out("dim_time"))
    return read_table(spark, wh.out("dim_time"))
