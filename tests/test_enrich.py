"""Lookups: IP ranges, agent dictionary and site-section rules (made-up lookup rows)."""

from pyspark.sql import functions as F

from logmart.operators.enrich import (
    classify_device,
    classify_topic,
    geolocate,
)
from logmart.sources.lookups import parse_agent_dictionary, parse_ip_ranges, parse_topic_rules


def lookup(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string")


def test_ip_ranges_first_lowest_start_wins(spark):
    ranges = parse_ip_ranges(lookup(spark, [
        "10.0.0.128 10.0.1.255 B", "10.0.0.0 10.0.0.255 A", "start_ip end_ip district", "", "10.9.0.0 10.8.0.0 X",
        "10.5.0.0\t10.7.255.255  WIDE trailing comment", "10.0.0.0 10.0.0.255", "10.0.0.300 10.0.1.0 Bad",
        "10.0.0.0 10.0.0.255 A2",
    ]))
    ips = ["10.0.0.0", "10.0.0.200", "10.0.0.255", "10.0.1.0", "10.0.1.255", "10.0.2.0", "10.0.1", "10.0.0.300",
           "::1", "10.6.3.3", "10.8.5.5"]
    hits = spark.createDataFrame([(ip,) for ip in ips + ips[:2]], "ip string")
    out = geolocate(hits, ranges)
    assert out.count() == len(ips) + 2
    got = {r.ip: (r.district, r.district_matched) for r in out.collect()}
    assert got == {
        "10.0.0.0": ("A", True), "10.0.0.200": ("A", True), "10.0.0.255": ("A", True),
        "10.0.1.0": ("B", True), "10.0.1.255": ("B", True), "10.0.2.0": ("10.0.2.0", False),
        "10.0.1": ("10.0.1", False), "10.0.0.300": ("10.0.0.300", False), "::1": ("::1", False),
        "10.6.3.3": ("WIDE", True), "10.8.5.5": ("10.8.5.5", False),
    }


def test_ip_ranges_parse(spark):
    ranges = parse_ip_ranges(lookup(spark, ["1.2.3.4 255.255.255.255 Z extra", "x y z", "1.2.3.4 1.2.3.5"]))
    assert [tuple(r) for r in ranges.collect()] == [(1, 16909060, 4294967295, "Z")]


def test_agent_dictionary_first_entry_wins(spark):
    dictionary = parse_agent_dictionary(lookup(spark, [
        '"User-Agent:   X  "', "X", "DNSWatch/1 ", "", "Desk/1"]))
    assert [tuple(r) for r in dictionary.collect()] == [
        (1, "X", "移动端"), (2, "X", "PC端"), (3, "DNSWatch/1", "开启域名监控"), (4, "", "PC端"), (5, "Desk/1", "PC端")]
    hits = spark.createDataFrame([("X",), ("x",), ("Desk/1",), ("Other",)], "user_agent string")
    got = {r.user_agent: (r.device, r.device_matched) for r in classify_device(hits, dictionary).collect()}
    assert got == {"X": ("移动端", True), "x": ("x", False), "Desk/1": ("PC端", True), "Other": ("Other", False)}


def test_topic_rules_last_match_wins(spark):
    rules = parse_topic_rules(lookup(spark, [
        "hadoop /hadoop", "hive\t/hadoop/hive", "sql /spark/sql", "spark  /spark ", "misc", "", "nodejs /nodejs"]))
    requests = ["GET /hadoop/hive/ddl HTTP/1.1", "GET /spark/sql HTTP/1.1", "GET /about HTTP/1.1", "-",
                "GET /nodejs?x=1 HTTP/1.1"]
    hits = spark.createDataFrame([(r,) for r in requests], "request string")
    expected = {
        "GET /hadoop/hive/ddl HTTP/1.1": ("hive", True), "GET /spark/sql HTTP/1.1": ("spark", True),
        "GET /about HTTP/1.1": ("GET /about HTTP/1.1", False), "-": ("-", False),
        "GET /nodejs?x=1 HTTP/1.1": ("nodejs", True),
    }
    got = {r.request: (r.topic, r.topic_matched) for r in classify_topic(hits, rules).collect()}
    assert got == expected


def test_thousands_of_topic_rules(spark):
    rules = spark.createDataFrame([(n, f"t{n}", f"/p{n}") for n in range(1, 2502)],
                                  "line_no bigint, topic string, prefix string")
    hits = spark.createDataFrame([("GET /p2501/x HTTP/1.1",), ("GET /p77 HTTP/1.1",), ("GET /q HTTP/1.1",)], "request string")
    got = {r.path: r.topic for r in classify_topic(hits, rules).collect()}
    # /p2501 also begins with /p2, /p25 and /p250; the last rule of the file wins.
    assert got == {"/p2501/x": "t2501", "/p77": "t77", "/q": "GET /q HTTP/1.1"}


def test_lookups_keep_row_count(spark, small):
    from logmart.plans.layers import Warehouse

    wh = Warehouse(spark, small)
    detail = wh.detail()
    timed = wh.lines().where(F.col("layout_ok") & F.col("time").isNotNull())
    assert detail.count() == timed.count()


def test_prefixes_match_as_text_starts(spark):
    prefixes = ["/a", "/a", "/ab", "/a/", "/é", "/\U0010ffff", "/abc", "/b", "/ab"]
    rules = spark.createDataFrame([(i, f"t{i}", p) for i, p in enumerate(prefixes)], "line_no int, topic string, prefix string")
    paths = ["/", "/a", "/ab", "/abcd", "/a/x", "/aa", "/az\U0010ffff", "/é", "/éé", "/e", "/\U0010ffffx", "/b", "/c", "x/a", "/a~"]
    hits = spark.createDataFrame([(f"GET {p}",) for p in paths], "request string")
    expected = {f"GET {p}": max(((i, f"t{i}") for i, x in enumerate(prefixes) if p.startswith(x)), default=(0, f"GET {p}"))[1] for p in paths}
    assert {r.request: r.topic for r in classify_topic(hits, rules).collect()} == expected
    assert classify_topic(hits, rules.limit(0)).where("topic_matched").count() == 0
