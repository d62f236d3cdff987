"""Column functions against hand-worked cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from logmart.functions import (
    format_minutes_seconds,
    hour_text_parts,
    ipv4_to_number,
    is_static_asset,
    parse_log_time,
    referer_source_id,
    referer_source_label,
    request_path,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_ip_to_number(spark):
    values = ["1.2.3.4", "255.255.255.255", "0.0.0.0", "10.0.1", "10.0.0.300", "::1", "a.b.c.d", "1.2.3.4.5", None,
              "01.2.3.4"]
    assert one_column(spark, values, ipv4_to_number) == [
        16909060, 4294967295, 0, None, None, None, None, None, None, 16909060]


def test_request_path(spark):
    values = ["GET /a?b=1 HTTP/1.1", "-", "GET  /x", "GET\t/y HTTP/2.0", "GET ", None]
    assert one_column(spark, values, request_path) == ["/a?b=1", None, "/x", "/y", None, None]


def test_referer_label_and_id(spark):
    values = ["-", "http://blog.example.com/google/", "http://blog.example.com/?q=baidu", "google",
              "http://GOOGLE.example.com/", None, "https://www.baidu.example/s?wd=news", "weixin.example"]
    assert one_column(spark, values, referer_source_label) == [
        "other", "google", "blog", "other", "other", "other", "baidu", "other"]
    assert one_column(spark, values, referer_source_id) == [1, 3, 2, 3, 0, 0, 2, 8]


def test_static_assets(spark):
    paths = ["/a.png", "/wp-admin/x", "/css/", "/a.PNG", "/a.jpeg", "/a.js?v=1", "/wp-", "/css/a", None,
             "/tech/nodejs", "/img/logo.gif"]
    assert one_column(spark, paths, is_static_asset) == [
        True, True, True, False, False, False, False, False, False, False, True]
    loose = one_column(spark, paths, lambda c: is_static_asset(c, loose=True))
    assert loose[9] is True and loose[3] is False


def test_parse_log_time(spark):
    values = ["2024-03-01 00:03:52", "2024-02-30 10:00:00", "2024-03-01 24:00:00", "2024-03-01 10:00:60",
              "27/Mar/2024:21:45:15 +0800", "2024-3-1 10:00:00", "2024-03-01 10:00:00 ", None]
    got = one_column(spark, values, parse_log_time)
    assert got[0] == datetime.datetime(2024, 3, 1, 0, 3, 52)
    assert got[1:] == [None] * 7


def test_times_in_another_layout(spark):
    values = ["27/Mar/2024:21:45:15 +0800", "29/Feb/2024:00:00:00 -9999", "30/Feb/2024:00:00:00 +0000", "27/mar/2024:21:45:15 +0800",
              "27/Mar/2024:21:45:15", "27/Mar/2024:21:45:60 +0800", "2024-03-27 21:45:15", None]
    got = one_column(spark, values, lambda c: parse_log_time(c, "dd/MMM/yyyy:HH:mm:ss Z"))
    assert got == [datetime.datetime(2024, 3, 27, 21, 45, 15), datetime.datetime(2024, 2, 29)] + [None] * 6
    parts = one_column(spark, values[:1], lambda c: F.to_json(F.struct(*[p.alias(n) for n, p in hour_text_parts(c, "dd/MMM/yyyy:HH:mm:ss Z").items()])))
    assert parts == ['{"date":"2024-03-27","year":"2024","month":"03","day":"27","hour":21}']


@pytest.mark.parametrize("ms,text", [(0, "0m0s"), (1_859_000, "30m59s"), (4_500_000, "75m0s"), (605_999, "10m5s")])
def test_minutes_seconds(spark, ms, text):
    assert one_column(spark, [ms], format_minutes_seconds, "bigint") == [text]
