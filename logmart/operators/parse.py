"""Parse raw log lines into their eight text fields and quarantine the rest.

A line is well formed when the whole line matches

    ip visitor [time] "request" status bytes "referer" "user agent"

as the Java regular expression LOG_LAYOUT (greedy groups, fields separated by
runs of white space).  Parsing is a pure projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmart.functions.times import TIME_LAYOUT, hour_text_parts, parse_log_time

# The log line layout: ip, visitor, time, request, status, bytes, referer, agent.
LOG_LAYOUT = r'(\S+)\s+(\S+)\s+\[(.+)\]\s+"(.+)"\s+(\d+)\s+(\d+)\s+"(.+)"\s+"(.+)"'

PARSED_FIELDS = ["ip", "sessionid", "time_raw", "request", "status", "sent_bytes", "referer", "user_agent"]

_WHOLE_LINE = "^" + LOG_LAYOUT + r"\z"
# The same layout for lines on one row without further quotes or brackets.  No part can end in two places there, so
# it finds the same groups, and without ever going back.
_USUAL_LINE = (r'^(?=.*+\z)(\S++)\s++(\S++)\s++\[([^\]"]++)\]\s++"([^"]++)"\s++(\d++)\s++(\d++)\s++"([^"]++)"\s++"([^"]++)"\z')
_MARK = "\u0000"
_SEP = "\u0001"


def _split_fields(line: Column) -> Column:
    """One regex pass that rewrites a matching line to its eight groups.

    The match is rewritten to MARK g1 SEP g2 ... SEP g8; a line that does not
    match is left as it is and so does not start with MARK.  Lines that already
    contain MARK or SEP take the slower path of one extraction per group.
    """
    # Of each pair of groups, the one of the pattern that did not match is empty.
    groups = _SEP.join(f"${i}${i + 8}" for i in range(1, 9))
    return F.regexp_replace(line, f"{_USUAL_LINE}|{_WHOLE_LINE}", _MARK + groups)


def parse_lines(positions: DataFrame) -> DataFrame:
    """Add ``layout_ok`` and the eight parsed fields (null when the layout fails).

    Keeps every input column.  A null line never matches.
    """
    line = F.col("line")
    plain = ~line.contains(_MARK) & ~line.contains(_SEP)
    staged = positions.withColumn("_plain", F.coalesce(plain, F.lit(False))).withColumn(
        "_rewritten", F.when(F.col("_plain"), _split_fields(line))
    )
    fast_ok = F.col("_rewritten").startswith(_MARK)
    ok = F.when(F.col("_plain"), fast_ok).otherwise(F.coalesce(line.rlike(_WHOLE_LINE), F.lit(False)))
    # A column of its own, so that a line is split once and not for each field.
    parts = F.when(fast_ok, F.split(F.substring(F.col("_rewritten"), 2, 1 << 30), _SEP, -1))
    fields = [
        F.when(
            F.col("layout_ok"),
            F.when(F.col("_plain"), F.get("_parts", i)).otherwise(F.regexp_extract(line, _WHOLE_LINE, i + 1)),
        ).alias(name)
        for i, name in enumerate(PARSED_FIELDS)
    ]
    base = [c for c in positions.columns]
    return (
        staged.withColumn("layout_ok", F.coalesce(ok, F.lit(False)))
        .withColumn("_parts", parts)
        .select(*base, "layout_ok", *fields)
    )


def add_hit_time(parsed: DataFrame, layout: str = TIME_LAYOUT) -> DataFrame:
    """Add the hit time (wall clock read as UTC) and its calendar parts.

    ``time`` is null when ``time_raw`` is not a valid time in ``layout`` (see
    ``functions.times``); the calendar parts are then null too.
    """
    time = parse_log_time(F.col("time_raw"), layout)
    parts = hour_text_parts(F.col("time_raw"), layout)
    out = parsed.withColumn("time", time)
    for name, expr in parts.items():
        out = out.withColumn(name, F.when(F.col("time").isNotNull(), expr))
    return out


def rejected(lines: DataFrame) -> DataFrame:
    """Quarantine rows: positions whose line fails the layout or whose time is invalid.

    Expects ``parse_lines`` then ``add_hit_time`` output.
    """
    reason = F.when(~F.col("layout_ok"), F.lit("layout")).when(F.col("time").isNull(), F.lit("bad_time"))
    return (
        lines.select("file_name", "line_no", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def without_parsed_text(lines: DataFrame) -> DataFrame:
    """Keep the raw text of rejected lines only; the others are whole in their fields.

    Expects ``parse_lines`` then ``add_hit_time`` output.
    """
    return lines.withColumn("line", F.when(~F.col("layout_ok") | F.col("time").isNull(), F.col("line")))
