"""Parsing and quarantine of raw lines (made-up lines shaped like real ones)."""

from pyspark.sql import functions as F

from logmart.operators import parse as operators
from logmart.operators.parse import LOG_LAYOUT, PARSED_FIELDS, add_hit_time, parse_lines, rejected

GOOD = '10.2.89.1 s9 [2024-01-01 00:03:52] "GET /nodejs HTTP/1.1" 200 1231 "http://baidu.example.com/" "Agent/1.0"'


def parse(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    return add_hit_time(parse_lines(df)).orderBy("line_no").collect()


def test_layout_cases(spark):
    lines = [
        GOOD,
        GOOD.replace(" s9 ", "   s9\t"),
        GOOD.replace(" 1231 ", " - "),
        GOOD.replace("10.2.89.1 s9", "10.2.89.1 - s9"),
        GOOD.replace('"http://baidu.example.com/"', '""'),
        "",
        GOOD + " ",
        GOOD.replace(" 200 ", " 399 "),
        None,
        GOOD.replace("[2024-01-01 00:03:52]", "[27/Mar/2024:21:45:15 +0800]"),
    ]
    rows = parse(spark, lines)
    assert [r.layout_ok for r in rows] == [True, True, False, False, False, False, False, True, False, True]
    assert rows[0].ip == "10.2.89.1" and rows[0].request == "GET /nodejs HTTP/1.1"
    assert rows[1].sessionid == "s9"
    assert rows[9].time is None and rows[0].time is not None


def test_embedded_quotes_are_greedy(spark):
    line = '1.1.1.1 v [2024-01-01 00:00:00] "GET / HTTP/1.1" 200 5 "-" "Mozilla "Brisk"/99.0"'
    row = parse(spark, [line])[0]
    assert row.user_agent == 'Mozilla "Brisk"/99.0'
    assert row.referer == "-"


def test_marker_characters_take_the_slow_path(spark):
    odd = GOOD.replace("Agent/1.0", "Agent\u0001/1.0\u0000")
    row = parse(spark, [odd])[0]
    assert row.layout_ok and row.user_agent == "Agent\u0001/1.0\u0000"


def test_rejected_reasons(spark):
    lines = [GOOD, "junk", GOOD.replace("2024-01-01", "2024-13-01")]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    out = {r.line_no: r.reason for r in rejected(add_hit_time(parse_lines(df))).collect()}
    assert out == {1: "layout", 2: "bad_time"}


def test_quick_pattern_finds_the_fields_of_the_layout(spark):
    agent = "Agent/1.0"
    lines = [GOOD, GOOD.replace("10.2.89.1", '"10.2"'), GOOD.replace("s9", "[s9]"), GOOD.replace("] ", "]\n"), GOOD.replace("] ", "] ] "),
             *[GOOD.replace(agent, odd) for odd in ('a "b" c', "a] b", "a\nb", "a\rb", "a\u0085b", "a\u2028b", "$1 \\ é😀", " ", 'x" 1 2 "y" "z')],
             GOOD + "\n", GOOD + " x", "x " + GOOD]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    whole = "^" + LOG_LAYOUT + r"\z"
    expected = [F.when(F.col("line").rlike(whole), F.regexp_extract("line", whole, i + 1)) for i in range(len(PARSED_FIELDS))]
    rows = parse_lines(df).select("line_no", F.array(*PARSED_FIELDS).alias("found"), F.array(*expected).alias("expected"),
                                  F.col("line").rlike(operators._USUAL_LINE).alias("quick")).orderBy("line_no").collect()
    assert [r.found for r in rows] == [r.expected for r in rows]
    assert rows[0].quick and not rows[5].quick
