"""Landing: one row per position without moving other lines, and line numbers of files read in parts."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logmart.plans import recovery
from logmart.plans.jobs import enrich
from logmart.plans.layers import Warehouse
from logmart.plans.quality import redelivered_lines
from logmart.sources.landing import LANDED_SCHEMA, distinct_positions, land_log_files, mark_repeated, number_lines, read_landed
from logmart.sources.tables import read_table


@pytest.mark.parametrize("bits", [1 << 26, 8])  # with 8 bits nearly every line is taken for a repeated one
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_first_copy_of_each_position(spark, data_root, folder, bits):
    landed = read_landed(spark, f"{data_root}/{folder}/access_log.parquet")
    best = {}
    for r in landed.collect():
        order = (r.batch_id, r.received_at, r.line is None, r.line or "")
        best[r.file_name, r.line_no] = min(best.get((r.file_name, r.line_no), order), order)
    found = distinct_positions(landed, bits).collect()
    assert sorted((r.file_name, r.line_no, r.batch_id, r.received_at, r.line or "") for r in found) == sorted(
        (*position, batch, at, text) for position, (batch, at, _, text) in best.items())


def test_only_repeated_lines_are_shuffled(spark, scratch):
    landed = spark.range(20_000).selectExpr("1L AS batch_id", "'f' AS file_name", "id AS line_no", "timestamp'2024-03-01' AS received_at", "repeat('x', 500) AS line")
    landed.union(landed.where("line_no < 10")).write.parquet(scratch + "/log")
    found = distinct_positions(spark.read.schema(LANDED_SCHEMA).parquet(scratch + "/log"))
    assert found.count() == 20_000
    found.write.format("noop").mode("overwrite").save()
    plan = found._jdf.queryExecution().optimizedPlan()
    assert "Aggregate [file_name" in plan.toString()
    shuffled = found.sparkSession.read.parquet(scratch + "/log").groupBy("file_name", "line_no").count().where("count > 1").count()
    assert shuffled == 10


def test_numbers_do_not_depend_on_how_a_file_is_read(spark, scratch):
    # Made-up log text with all kinds of line ends.
    text = "".join(f"line {i} ä{'x' * (i * 37 % 90)}" + ["\n", "\r\n", "\r", "\n\n"][i % 4] for i in range(3_000)) + "no line end"
    for name, body in (("a b%20.log", text), ("b.log", "only\n"), ("c.log", "")):
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.write(body)
    lines = re.split("\r\n|\r|\n", text)
    for size in ("1000b", "7k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = number_lines(spark, f"{scratch}/*.log").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted((r.line_no, r.line) for r in found if "b.log" not in r.file_name) == list(enumerate(lines, 1))
        assert [(r.line_no, r.line) for r in found if r.file_name.endswith("/b.log")] == [(1, "only")]


def test_a_file_lands_once(spark, scratch):
    for name in ("a b%20.log", "b+c.log"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as handle:
            handle.write("one\ntwo\n")
        for _ in range(2):
            land_log_files(spark, f"{scratch}/*.log", f"{scratch}/table", 7)
    rows = read_landed(spark, f"{scratch}/table").collect()
    assert sorted((r.line_no, r.line, r.batch_id) for r in rows) == [(1, "one", 7)] * 2 + [(2, "two", 7)] * 2


def test_recovered_lines_join_the_stored_days_once(spark, data_root, scratch):
    wh = Warehouse(spark, f"{data_root}/sf0.01", f"{scratch}/w")
    before = enrich(wh).count()
    unreadable = read_table(spark, wh.out("quarantine_time")).count()
    first = sorted(recovery.recover_times(wh, recovery.SERVER_LAYOUT).collect())
    assert len(first) > 10
    assert sorted(recovery.recover_times(wh, recovery.SERVER_LAYOUT).collect()) == first
    stored = read_table(spark, wh.out("detail"))
    assert stored.count() == before + len(first) == stored.select("file_name", "line_no").distinct().count()
    assert read_table(spark, wh.out("quarantine_time")).count() == unreadable - len(first)
    assert stored.join(wh.detail().select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").where(F.col("time_raw").startswith("2024")).count() == 0


def test_lines_without_copies_are_not_shuffled_to_find_copies(spark, scratch):
    landed = spark.range(20_000).selectExpr("1L AS batch_id", "'f' AS file_name", "id AS line_no", "timestamp'2024-03-01' AS received_at", "'x' AS line")
    landed.union(landed.where("line_no < 10")).write.parquet(scratch + "/access_log.parquet")
    marked = mark_repeated(read_landed(spark, scratch + "/access_log.parquet")).where("_repeated")
    assert 20 <= marked.count() < 60
    assert sorted((r.line_no, r.copies) for r in redelivered_lines(spark, scratch).collect()) == [(n, 2) for n in range(10)]


def test_new_lines_are_not_shuffled_to_leave_out_earlier_ones(spark, scratch):
    lines = spark.range(20_000).selectExpr("1L AS batch_id", "'f' AS file_name", "id AS line_no", "timestamp'2024-03-01' AS received_at", "'x' AS line")
    lines.where("line_no >= 5000").union(lines.where("line_no between 5000 and 5009")).write.parquet(scratch + "/log")
    landed, seen = read_landed(spark, scratch + "/log"), lines.where("line_no < 5020").select("line_no", "file_name")
    assert 30 <= mark_repeated(landed, seen=seen).where("_repeated").count() < 90
    for bits in (1 << 26, 8):
        assert sorted(r.line_no for r in distinct_positions(landed, bits, seen).collect()) == list(range(5020, 20_000))


def test_landed_lines_are_stored_small(spark, scratch):
    # Made-up log text: long lines that differ in a number.
    with open(f"{scratch}/a.log", "w", encoding="utf-8") as handle:
        handle.writelines(f'10.0.0.{i * 7919 % 251} v{i * 104729 % 99991} "GET /page/{i * 31 % 977}" "Agent/{i % 13}.0 (made up)"\n' for i in range(20_000))
    land_log_files(spark, f"{scratch}/a.log", f"{scratch}/table", 1)
    read_landed(spark, f"{scratch}/table").write.option("compression", "snappy").parquet(f"{scratch}/plain")
    size = {name: sum(f.stat().st_size for f in Path(scratch, name).glob("*.parquet")) for name in ("table", "plain")}
    assert size["table"] < 0.8 * size["plain"]
