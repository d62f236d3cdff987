"""Reports and sinks over small rows made for the tests."""

import datetime

import pytest

from pyspark.sql import functions as F

from logmart.plans.pageviews import cube_by_date
from logmart.operators.visits import peak_concurrency
from logmart.plans.quality import MalformedLine, broken_links, ingest_or_abort
from logmart.plans.layers import Warehouse
from logmart.plans.visits import attribute_visits
from logmart.sources.tables import save_as


def at(day, hour=0, minute=0, second=0):
    return datetime.datetime(2024, 3, day, hour, minute, second)


def test_peak_counts_both_ends_and_every_date(spark):
    visits = [(at(1, 10), at(1, 11)), (at(1, 11), at(1, 11)), (at(1, 12), at(1, 12, 5)), (at(1, 12, 5, 1), at(1, 13)),
              (at(2, 23), at(5, 1)), (at(2, 23), at(3, 0)), (at(5, 1, 0, 1), at(5, 2))]
    found = peak_concurrency(spark.createDataFrame(visits, "start_time timestamp, end_time timestamp")).collect()
    assert {r.date.day: (r.peak_visits, r.peak_time) for r in found} == {
        1: (2, at(1, 11)), 2: (2, at(2, 23)), 3: (2, at(3)), 4: (1, at(4)), 5: (1, at(5))}


def test_visits_inherit_the_last_outside_source(spark):
    own, search, blog = "https://www.site.example/a", "https://www.google.example/q", "https://blog.example/"
    referers = {"a": [own, search, "-", own, blog, "-"], "-": [search, "-"], "b": ["https://www.site.example.org/"]}
    hits = [(v, n, at(n, 5), "f", 1, r) for v, all_ in referers.items() for n, r in enumerate(all_, 1)]
    hits += [("a", 1, at(1, 5), "f", 2, search), ("a", 3, at(3, 4), "g", 1, own)]  # not a landing hit; an earlier landing hit
    table = spark.createDataFrame(hits, "sessionid string, visit_no int, time timestamp, file_name string, line_no bigint, referer string")
    found = {(r.sessionid, r.visit_no): (r.source_id, r.inherited) for r in attribute_visits(table).collect()}
    assert [found["a", n] for n in range(1, 7)] == [(1, False), (3, False), (3, True), (3, True), (6, False), (6, True)]
    assert [found["-", 1], found["-", 2], found["b", 1]] == [(3, False), (1, False), (0, False)]


def test_links_to_pages_that_came_back_are_left_out(spark):
    site = "https://www.site.example"
    hits = [(1, "/gone", "404", f"{site}/p?x=1"), (2, "/gone", "404", f"{site}/p?x=1"), (3, "/gone", "404", "-"), (1, "/gone", "200", f"{site}/old"),
            (1, "/back", "404", f"{site}/p"), (2, "/back", "200", "-"), (1, "/lost", "404", site), (1, "/lost", "404", f"{site}.org/p")]
    table = spark.createDataFrame([("f", n, at(1, hour), f"GET {path} HTTP/1.1", status, referer) for n, (hour, path, status, referer) in enumerate(hits)],
                                  "file_name string, line_no bigint, time timestamp, request string, status string, referer string")
    assert list(map(tuple, broken_links(table).collect())) == [("/p?x=1", "/gone", 2, at(1, 2))]


def test_malformed_line_stops_the_load(spark, data_root, scratch):
    # Made-up log lines.
    good = '10.0.0.1 v1 [2024-03-01 10:00:00] "GET / HTTP/1.1" 200 5 "-" "agent"'
    schema = "batch_id bigint, file_name string, line_no bigint, received_at timestamp, line string"

    def load(lines):
        landed = spark.createDataFrame([(1, "f", n, at(1), line) for n, line in lines], schema)
        return ingest_or_abort(Warehouse(spark, f"{data_root}/odd", scratch, landed=landed))

    assert load([(1, good), (2, good)]).count() == 2
    with pytest.raises(MalformedLine) as stopped:
        load([(1, good), (12, "cut"), (3, None), (4, good)])
    assert (stopped.value.file_name, stopped.value.line_no, stopped.value.line) == ("f", 3, None)
    assert spark.read.parquet(f"{scratch}/parsed").count() == 2


# Texts made up to break careless formats.
TEXTS = [None, "", " lead", "trail ", "\ttab\t", '"', '""', 'a"b', "back\\slash", "ends\\", '\\"', "a,b", "line\nbreak", "cr\rlf\r\n", "null", "\\N", "#c", "'", "北京 é 😀", "{}"]


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_every_format_keeps_every_text(spark, scratch, format):
    values = [(i, t, t, datetime.datetime(2024, 3, 1, 1, 2, 3, 456_789), datetime.date(2024, 3, 1)) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(values, "id bigint, first string, last string, time timestamp, date date").select("first", "id", "time", "date", "last")
    name = f"formats.{format}_texts"
    expected = sorted(map(tuple, df.collect()), key=lambda r: r[1])
    for _ in range(2):
        assert sorted(map(tuple, save_as(df, name, scratch, format).collect()), key=lambda r: r[1]) == expected
    assert save_as(df, name, scratch, format, "append").count() == 2 * len(TEXTS)
    assert save_as(df, name, scratch, "orc" if format != "orc" else "json").schema == df.schema
    with pytest.raises(ValueError):
        save_as(df, name, scratch, "xml")


def test_cube_counts_visitors_without_holding_them(spark):
    hits = spark.createDataFrame([("a", "d", None, "x", "s"), ("a", "d", None, "y", "s"), ("b", "d", "t", "x", "s"), ("-", "d", "t", "x", "s")],
                                 "sessionid string, device string, topic string, location string, source string").withColumn("date", F.lit("2024-03-01").cast("date"))
    cube = cube_by_date(hits)
    found = {(r.dims, r.device, r.topic, r.location, r.source): (r.views, r.visitors) for r in cube.collect()}
    assert found["", None, None, None, None] == (4, 2)
    assert found["topic", None, None, None, None] == (2, 1) and found["topic", None, "t", None, None] == (2, 1)
    assert found["device,location", "d", None, "x", None] == (3, 2)
    assert len({key[0] for key in found}) == 16
