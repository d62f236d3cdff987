"""Lookups that enrich each hit: district by IP range, device class by user
agent, site section by request path.

Each lookup returns exactly one row per input row.  A lookup is reduced to a
table with at most one match per key and cached, so that Spark knows its bytes
and broadcasts it when it is small; the hits are then not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmart.functions.network import ipv4_to_number
from logmart.functions.requests import request_path
from logmart.plans.sizing import measured

BUCKET_BITS = 16  # IP ranges are bucketed by /16 block for an equi-join key.


def _bucket_span(lo: Column, hi: Column) -> Column:
    return F.sequence(F.shiftright(lo, BUCKET_BITS), F.shiftright(hi, BUCKET_BITS))


def range_segments(ranges: DataFrame) -> DataFrame:
    """Resolve overlapping ranges into disjoint segments, each with its winning district.

    ``ranges`` has (line_no, lo, hi, district).  For any address, the matching
    range with the lowest ``lo`` wins, then the lowest ``line_no``.  Segment
    bounds are all range starts and ends, so within a segment the set of
    covering ranges is constant and the winner is resolved once per segment.
    The result has (seg_lo, seg_hi, district); uncovered space has no segment.
    """
    valid = ranges.where(F.col("lo") <= F.col("hi"))
    points = valid.select(F.col("lo").alias("p")).union(valid.select((F.col("hi") + 1).alias("p"))).distinct()
    # Boundary points of a lookup file: at most two per range line.
    order = Window.orderBy("p")
    segments = (
        points.withColumn("next", F.lead("p").over(order))
        .where(F.col("next").isNotNull())
        .select(F.col("p").alias("seg_lo"), (F.col("next") - 1).alias("seg_hi"))
    )
    covering = valid.select("*", F.explode(_bucket_span(F.col("lo"), F.col("hi"))).alias("bucket"))
    seg_keyed = segments.withColumn("bucket", F.shiftright("seg_lo", BUCKET_BITS))
    matches = seg_keyed.join(covering, "bucket").where(
        (F.col("lo") <= F.col("seg_lo")) & (F.col("seg_lo") <= F.col("hi"))
    )
    return matches.groupBy("seg_lo", "seg_hi").agg(
        F.min_by("district", F.struct("lo", "line_no")).alias("district")
    )


def segment_buckets(segments: DataFrame) -> DataFrame:
    """Explode disjoint segments into /16 buckets for an equi-join with hits.

    Segments are disjoint, so the row count is at most 65,536 plus twice the
    number of segments whatever the ranges look like.
    """
    return segments.select(
        F.explode(_bucket_span(F.col("seg_lo"), F.col("seg_hi"))).alias("_bucket"),
        F.col("seg_lo").alias("_seg_lo"),
        F.col("seg_hi").alias("_seg_hi"),
        F.col("district").alias("_range_district"),
    )


def geolocate(df: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``district`` and ``district_matched``.

    The district is that of the winning range containing the IP's number; an
    IP with no number (not dotted IPv4) or no covering range keeps its own text.
    """
    buckets = measured(segment_buckets(range_segments(ranges)))
    return locate_in_segments(df, buckets, ip_col)


def locate_in_segments(df: DataFrame, buckets: DataFrame, ip_col: str = "ip") -> DataFrame:
    """``geolocate`` with ready segment buckets (``segment_buckets`` output).

    Segments are disjoint, so the equi-join on the /16 bucket plus the bounds
    test matches at most one segment per hit: the row count is kept exactly.
    """
    num = ipv4_to_number(F.col(ip_col))
    keyed = df.withColumn("_ip_num", num).withColumn("_bucket", F.shiftright("_ip_num", BUCKET_BITS))
    joined = keyed.join(
        buckets,
        (keyed["_bucket"] == buckets["_bucket"])
        & (keyed["_ip_num"] >= buckets["_seg_lo"])
        & (keyed["_ip_num"] <= buckets["_seg_hi"]),
        "left",
    )
    return joined.select(
        *[keyed[c] for c in df.columns],
        F.coalesce(F.col("_range_district"), F.col(ip_col)).alias("district"),
        F.col("_range_district").isNotNull().alias("district_matched"),
    )


def dictionary_winners(dictionary: DataFrame) -> DataFrame:
    """One entry per agent key: the one with the lowest line_no."""
    return dictionary.groupBy("user_agent").agg(F.min_by("device", "line_no").alias("device"))


def classify_device(df: DataFrame, dictionary: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Add ``device`` and ``device_matched``.

    An agent equal to a dictionary key (exact text) takes that key's class; any
    other agent keeps its own text.
    """
    winners = measured(dictionary_winners(dictionary))
    return classify_device_with(df, winners, agent_col)


def classify_device_with(df: DataFrame, winners: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """``classify_device`` with ready per-key winners (``dictionary_winners`` output)."""
    keyed = winners.select(F.col("user_agent").alias("_agent_key"), F.col("device").alias("_dict_device"))
    joined = df.join(keyed, df[agent_col] == keyed["_agent_key"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_dict_device"), F.col(agent_col)).alias("device"),
        F.col("_dict_device").isNotNull().alias("device_matched"),
    )


def prefix_segments(rules: DataFrame, key_bytes: int) -> DataFrame:
    """Resolve overlapping prefixes into disjoint intervals of text, each with the topic of its last rule.

    A prefix covers all texts from itself to itself followed by the byte 255, which no text has.
    Between two such bounds the covering rules are the same, so the winner is found once.  ``_key`` is the first
    ``key_bytes`` bytes (at most those of the shortest prefix), which everything in an interval shares.
    """
    start = F.col("prefix").cast("binary")
    spans = rules.select("line_no", "topic", start.alias("lo"), F.concat(start, F.unhex(F.lit("FF"))).alias("hi"))
    points = spans.select(F.explode(F.array("lo", "hi")).alias("_from")).distinct()
    # Bounds of a lookup file: at most two per rule.
    bounds = points.withColumn("_to", F.lead("_from").over(Window.orderBy("_from"))).where("_to is not null")

    def key(column: str) -> Column:
        return F.substring(column, 1, key_bytes)

    covered = bounds.withColumn("_key", key("_from")).join(spans.withColumn("_key", key("lo")), "_key").where("lo <= _from and _from < hi")
    return covered.groupBy("_key", "_from", "_to").agg(F.max_by("topic", "line_no").alias("_topic"))


def classify_topic(df: DataFrame, rules: DataFrame, request_col: str = "request") -> DataFrame:
    """Add ``path``, ``topic`` and ``topic_matched``.

    ``path`` is the request's second token; the topic is that of the matching
    rule with the highest line_no (the last one in the file, not the longest
    prefix), or the whole request text when no rule matches or there is no path.

    One join finds the interval of text that a path lies in, whatever the number and lengths of the prefixes.
    """
    shortest = rules.agg(F.min(F.octet_length("prefix"))).first()[0] or 0
    segments = measured(prefix_segments(rules, shortest))
    text = F.col("path").cast("binary")
    with_path = df.withColumn("path", request_path(F.col(request_col)))
    inside = (F.substring(text, 1, shortest) == F.col("_key")) & (text >= F.col("_from")) & (text < F.col("_to"))
    return with_path.join(segments, inside, "left").select(
        *[with_path[c] for c in with_path.columns],
        F.coalesce(F.col("_topic"), F.col(request_col)).alias("topic"),
        F.col("_topic").isNotNull().alias("topic_matched"),
    )
