"""Lookup files: IP ranges, the user-agent dictionary, site-section rules and
the four label dimension files.

Each file arrives as (line_no, line) rows so that file order is explicit; the
readers here turn them into typed lookup tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmart.functions.network import ipv4_to_number

LOOKUP_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DIM_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Device classes of the user-agent dictionary.
DESKTOP = "PC端"
MOBILE = "移动端"
MONITORING = "开启域名监控"

# Label dimension files and the dimension each one feeds.
DIMENSION_FILES = {
    "source.dat": "source",
    "topic.dat": "topic",
    "pcormove.dat": "device",
    "location.dat": "location",
}


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path)


def read_dimension_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DIM_LINES_SCHEMA).parquet(path)


def strip_white(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def white_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on runs of white space; empty array for blank text."""
    stripped = strip_white(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"\s+", -1))


def parse_ip_ranges(lines: DataFrame) -> DataFrame:
    """(line_no, lo, hi, district) for every valid range line.

    Tokens 1-3 are start IP, end IP and district; later tokens are ignored.
    Lines with fewer than three tokens or an invalid IPv4 bound are skipped.
    A range with lo above hi is kept; it matches nothing.
    """
    tokens = white_tokens(F.col("line"))
    return (
        lines.select("line_no", tokens.alias("t"))
        .where(F.size("t") >= 3)
        .select(
            "line_no",
            ipv4_to_number(F.col("t")[0]).alias("lo"),
            ipv4_to_number(F.col("t")[1]).alias("hi"),
            F.col("t")[2].alias("district"),
        )
        .where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    )


def parse_agent_dictionary(lines: DataFrame) -> DataFrame:
    """(line_no, user_agent, device) for every line, blank lines included.

    Double quotes are removed first.  ``User-Agent:`` lines lose the prefix and
    are mobile agents; lines starting ``DNS`` are monitoring agents; all others
    are desktop agents.  Keys are trimmed after the prefix test.
    """
    text = F.coalesce(F.regexp_replace("line", '"', ""), F.lit(""))
    mobile = text.startswith("User-Agent:")
    key = F.when(mobile, F.substring(text, len("User-Agent:") + 1, 1 << 30)).otherwise(text)
    device = (
        F.when(mobile, F.lit(MOBILE))
        .when(text.startswith("DNS"), F.lit(MONITORING))
        .otherwise(F.lit(DESKTOP))
    )
    return lines.select("line_no", strip_white(key).alias("user_agent"), device.alias("device"))


def parse_topic_rules(lines: DataFrame) -> DataFrame:
    """(line_no, topic, prefix) for every line with at least two tokens."""
    tokens = white_tokens(F.col("line"))
    return (
        lines.select("line_no", tokens.alias("t"))
        .where(F.size("t") >= 2)
        .select("line_no", F.col("t")[0].alias("topic"), F.col("t")[1].alias("prefix"))
    )


def parse_dimension_lines(dim_lines: DataFrame) -> DataFrame:
    """(dimension, id, label), one row per distinct entry of the four files.

    Each line is an integer id and a label separated by white space; trailing
    white space is ignored and exactly repeated entries count once.  Lines of
    other files, or without an integer id and a label, are not entries.
    """
    mapping = F.create_map(*[F.lit(x) for pair in DIMENSION_FILES.items() for x in pair])
    entry = r"^\s*([0-9]+)\s+(.*?)\s*\z"
    line = F.col("line")
    return (
        dim_lines.select(
            mapping[F.col("file")].alias("dimension"),
            F.when(line.rlike(entry), F.regexp_extract(line, entry, 1).try_cast("int")).alias("id"),
            F.regexp_extract(line, entry, 2).alias("label"),
        )
        .where(F.col("dimension").isNotNull() & F.col("id").isNotNull() & (F.col("label") != ""))
        .distinct()
    )
