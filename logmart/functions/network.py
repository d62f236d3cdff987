"""Client address functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal octets; the 0-255 bound is checked numerically.
_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _octets(ip: Column) -> list[Column]:
    parts = F.split(ip, r"\.", -1)
    return [F.get(parts, i).try_cast("bigint") for i in range(4)]


def is_ipv4(ip: Column) -> Column:
    """True when ``ip`` is exactly four decimal octets, each 0-255."""
    octets = _octets(ip)
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    return F.coalesce(ip.rlike(_DOTTED_QUAD) & in_range, F.lit(False))


def ipv4_to_number(ip: Column) -> Column:
    """Dotted IPv4 text as its base-256 number (``1.2.3.4`` -> 16909060).

    Null for anything else: three octets, an octet above 255, IPv6, other text.
    """
    a, b, c, d = _octets(ip)
    number = ((a * 256 + b) * 256 + c) * 256 + d
    return F.when(is_ipv4(ip), number).cast("bigint")
