"""Find rows by their keys in a long list of keys, and move only the rows that may be in it.

The hashes of the listed keys are marked in a bitmap, 8 MiB by default, which every task gets.  Rows whose
bit is not set are certainly not listed and stay where they are read; the others are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK_BITS = 1 << 26


def _is_marked(marks: str, bit: Column) -> Column:
    """Whether one bit of a bitmap is set; false without a bitmap."""
    byte = F.conv(F.hex(F.substring(marks, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def with_mark(rows: DataFrame, name: str, on: list[str], hashes: DataFrame, bits: int = MARK_BITS) -> DataFrame:
    """Add the boolean ``name``: true for every row whose ``xxhash64`` of ``on`` is in ``hashes`` (``hash``), and for a few others."""
    place = F.pmod(F.col("hash"), F.lit(bits))
    marks = hashes.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    own = F.pmod(F.xxhash64(*on), F.lit(bits))
    return rows.withColumn("_bucket", F.bitmap_bucket_number(own)).join(F.broadcast(marks), "_bucket", "left").withColumn(
        name, _is_marked("_marks", F.bitmap_bit_position(own))).drop("_bucket", "_marks")


def _with_listed(rows: DataFrame, keys: DataFrame, on: list[str], bits: int) -> DataFrame:
    return with_mark(rows, "_listed", on, keys.select(F.xxhash64(*on).alias("hash")), bits)


def with_keys(rows: DataFrame, keys: DataFrame, on: list[str], bits: int = MARK_BITS) -> DataFrame:
    """The ``rows`` whose ``on`` is in ``keys``."""
    return _with_listed(rows, keys, on, bits).where("_listed").join(keys.select(*on).hint("merge"), on, "left_semi").select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, on: list[str], bits: int = MARK_BITS) -> DataFrame:
    """The ``rows`` whose ``on`` is not in ``keys``; null is in no list."""
    checked = _with_listed(rows, keys, on, bits)
    others = checked.where("_listed").join(keys.select(*on).hint("merge"), on, "left_anti")
    return checked.where("not _listed").select(*rows.columns).union(others.select(*rows.columns))
