"""Mix sources towards flatter shares of tokens: temperature, then whole and partial passes over each source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmart.llm.tables import stored

BISECTIONS = 30
BLOCKS = 4096


def word_count() -> Column:
    """Tokens of a text, counted as runs between white space; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _place() -> Column:
    """Where a document stands in the random order of its source: an even spread from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(42), "doc_id"), 1)


def _block(place: str) -> Column:
    return F.shiftright(place, 63 - BLOCKS.bit_length() + 1)


def _order() -> Column:
    """Where a reading stands in its pass: every pass deals the blocks, and the documents in each, in an order of its own."""
    block = F.xxhash64("pass", _source(), _block("_place"))
    return F.shiftleft(F.shiftrightunsigned(block, 33), 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64("pass", "doc_id"), 32))


def temperature_weights(tokens: DataFrame, entropy: float | None = None, repeats: float = 2.0) -> DataFrame:
    """Add ``weight`` to ``source, tokens``: the token share to a power, normalised to a sum of 1.

    The exponent lies between 0 (all sources alike) and 1 (shares as they are)
    and is found by bisection: the largest whose weights reach ``entropy``, given
    as a part of the entropy of equal weights; or, without it, the smallest at
    which no source is read more than ``repeats`` times as often as another.
    Sources without tokens get no row.
    """
    tokens = tokens.where("tokens > 0")
    total = tokens.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(float(total))

    def measured(exponent: float) -> tuple[float, bool]:
        power = F.pow(share, F.lit(exponent))
        row = tokens.agg(F.sum(power).alias("sum"), F.sum(power * F.log(power)).alias("logs"), F.count("*").alias("n"),
                         F.max(power / share).alias("most"), F.min(power / share).alias("least")).first()
        if not row.n:
            return 1.0, True
        if entropy is None:
            return row["sum"], row.most <= repeats * row.least
        return row["sum"], math.log(row["sum"]) - row.logs / row["sum"] < entropy * math.log(row.n)

    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if measured(middle)[1] else (middle, high)
    exponent = high if entropy is None else low
    return tokens.withColumn("weight", F.pow(share, F.lit(exponent)) / F.lit(measured(exponent)[0]))


def plan_passes(docs: DataFrame, entropy: float | None = None, repeats: float = 2.0, budget: int | None = None) -> DataFrame:
    """Per source, how often its documents are read: ``source, weight, passes, until``.

    Every document is read in ``passes`` whole passes, and once more if its place
    in the source's random order lies before ``until``.  ``budget`` is the number
    of tokens to read in all; by default it is the smallest with which every
    source is read at least once, so that no document is lost.

    The partial pass is cut to the document: the order is dealt into blocks, sums
    of blocks find the one where the tokens run out, and only that block is
    summed document by document.
    """
    block = _block("place")
    sized = stored(docs.select(_source().alias("source"), _place().alias("place"), word_count().alias("n")), "sized")
    blocks = stored(sized.groupBy("source", block.alias("block")).agg(F.sum("n").alias("n")), "blocks")
    sources = stored(blocks.groupBy("source").agg(F.sum("n").alias("tokens")), "source_tokens")
    weights = stored(temperature_weights(sources, entropy, repeats), "weights")
    if budget is None:
        budget = weights.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0
    share = F.round(F.col("weight") * F.lit(float(budget)) / F.col("tokens"), 9)
    wanted = weights.select("source", "weight", F.floor(share).alias("passes"),
                            F.floor((share - F.floor(share)) * F.col("tokens")).alias("rest"))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("block"))
    cuts = blocks.withColumn("upto", upto).join(wanted, "source").where("upto > rest").groupBy("source").agg(
        F.min(F.struct("block", (F.col("rest") - F.col("upto") + F.col("n")).alias("left"))).alias("cut"))
    inside = sized.join(cuts.select("source", "cut.*"), "source").where(block == F.col("block"))
    ends = inside.withColumn("upto", F.sum("n").over(Window.partitionBy("source", "block").orderBy("place"))).where(
        "upto > left").groupBy("source").agg(F.min("place").alias("until"))
    return stored(wanted.join(ends, "source", "left").select(
        "source", "weight", "passes", F.coalesce("until", F.lit(0)).alias("until")), "passes")


def mix_sources(docs: DataFrame, entropy: float | None = None, repeats: float = 2.0, budget: int | None = None) -> DataFrame:
    """Repeat documents (``doc_id, text, source``) so that their sources reach the planned weights.

    Returns the given columns, one row per reading, and the readings' order:
    ``pass`` and ``place`` within it, which follows another order in every pass
    (these two replace columns of the same name).  Null and empty source names are one source.  A source without any
    token is read once.  Rows that share a doc_id stay together.
    """
    plan = plan_passes(docs, entropy, repeats, budget).select(F.col("source").alias("_source"), "passes", "until")
    columns = [c for c in docs.columns if c not in ("pass", "place")]
    readings = F.when(F.col("_passes.passes").isNull(), F.lit(1)).otherwise(
        F.col("_passes.passes") + F.when(_place() < F.col("_passes.until"), 1).otherwise(0)).cast("int")
    joined = docs.select(*columns).join(plan.select("_source", F.struct("passes", "until").alias("_passes")),
                                        _source() == F.col("_source"), "left")
    repeated = joined.withColumn("_n", readings).where("_n > 0")
    passes = repeated.select(*columns, F.explode(F.sequence(F.lit(1), "_n")).alias("pass"), _place().alias("_place"))
    return passes.select(*columns, "pass", _order().alias("place"))


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Readings of the documents table after mixing its sources: document, source, pass and place in the pass."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "pass", "place")
