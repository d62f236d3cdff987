"""Hit-time functions.

Hit times are wall-clock text without zone.  They are read as UTC whatever
the session zone is, and the calendar parts come from the text itself, so a
session in another zone gives the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# What each field of a time layout looks like.
FIELDS = {
    "yyyy": "[0-9]{4}", "MMM": f"(?:{'|'.join(MONTHS)})", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "HH": "[0-9]{2}", "mm": "[0-9]{2}",
    "ss": "[0-9]{2}", "Z": "[+-][0-9]{4}",
}
WIDTHS = {"yyyy": 4, "MMM": 3, "Z": 5}


def _read_layout(layout: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """The pattern of a whole time text, and each field's first character (from 1) and width."""
    pattern, places, at = "^", {}, 1
    for piece in re.split(f"({'|'.join(FIELDS)})", layout):
        width = WIDTHS.get(piece, 2) if piece in FIELDS else len(piece)
        if piece in FIELDS:
            places[piece] = (at, width)
        pattern += FIELDS.get(piece, re.escape(piece))
        at += width
    return pattern + r"\z", places


def _texts(time_raw: Column, layout: str) -> dict[str, Column]:
    """The text of each field; a month's name as its two digits."""
    texts = {name: F.substring(time_raw, *place) for name, place in _read_layout(layout)[1].items()}
    if "MMM" in texts:
        number = (F.position(texts["MMM"], F.lit("".join(MONTHS))) + 2) / 3
        texts["MM"] = F.lpad(number.cast("int").cast("string"), 2, "0")
    return texts


def parse_log_time(time_raw: Column, layout: str = TIME_LAYOUT) -> Column:
    """The instant of a wall-clock time read as UTC.

    A layout has the fields yyyy, MM or MMM (Jan to Dec), dd, HH, mm and ss, each once, perhaps Z (a sign
    and four digits, which never shift the time), and other characters as they are.
    Null unless the text has exactly that layout and names a real calendar
    time (month 1-12, a day of that month, hour 0-23, minute and second 0-59).
    """
    texts = _texts(time_raw, layout)
    year, month, day, hour, minute, second = (texts[f].try_cast("int") for f in ("yyyy", "MM", "dd", "HH", "mm", "ss"))
    stamp = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(time_raw.rlike(_read_layout(layout)[0]) & (second < 60), stamp)


def hour_text_parts(time_raw: Column, layout: str = TIME_LAYOUT) -> dict[str, Column]:
    """Calendar parts of a valid time text: date, year, month, day (zero-padded text), hour."""
    texts = _texts(time_raw, layout)
    return {
        "date": F.to_date(F.concat_ws("-", texts["yyyy"], texts["MM"], texts["dd"])),
        "year": texts["yyyy"],
        "month": texts["MM"],
        "day": texts["dd"],
        "hour": texts["HH"].cast("int"),
    }


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The first instant of a timestamp's UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
