"""Column expressions: every function takes and returns a ``Column``.

They compile to built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from logmart.functions.network import ipv4_to_number, is_ipv4
from logmart.functions.requests import is_static_asset, request_path
from logmart.functions.referers import REFERER_KEYWORDS, referer_source_id, referer_source_label
from logmart.functions.times import TIME_LAYOUT, hour_text_parts, parse_log_time
from logmart.functions.durations import format_minutes_seconds, millis_between

__all__ = [
    "REFERER_KEYWORDS",
    "TIME_LAYOUT",
    "format_minutes_seconds",
    "hour_text_parts",
    "ipv4_to_number",
    "is_ipv4",
    "is_static_asset",
    "millis_between",
    "parse_log_time",
    "referer_source_id",
    "referer_source_label",
    "request_path",
]
