"""Cut a corpus into shards of near-equal bytes by splitting it like a k-d tree over its metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmart.llm.tables import running_totals, stored
from logmart.session import work_folder

SEARCH_BITS = (16, 16, 16)
LOW_BITS = 15


def text_size() -> Column:
    """Bytes a document takes: its text in UTF-8 and one separator."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _numeric(name: str, kind: T.DataType) -> Column:
    """A metadata column as a number: numbers and times as they are, anything else by the first six bytes of its text."""
    if isinstance(kind, (T.NumericType, T.BooleanType, T.TimestampType)):
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
    return F.conv(F.hex(F.substring(F.rpad(F.encode(F.col(name).cast("string"), "UTF-8"), 6, F.lit(b"\0")), 1, 6)), 16, 10).cast("double")


def _keys(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """One sortable 63-bit key per dimension: the value scaled to its range, then a hash that breaks ties."""
    kinds = {f.name: f.dataType for f in docs.schema.fields}
    values = [_numeric(d, kinds[d]) for d in dimensions]
    ends = docs.agg(*[f(v).alias(f"{n}{i}") for i, v in enumerate(values) for f, n in ((F.min, "low"), (F.max, "high"))]).first()
    keys = []
    for i, value in enumerate(values):
        low, high = ends[f"low{i}"] or 0.0, ends[f"high{i}"] or 0.0
        scaled = F.coalesce((value - low) / (high - low), F.lit(0.0)) if high > low else F.lit(0.0)
        tie = F.xxhash64(F.lit(i), "doc_id").bitwiseAND(F.lit(0xFFFFFFFF))
        keys.append(F.shiftleft((scaled * (2**31 - 1)).cast("long"), 32).bitwiseOR(tie).alias(f"key{i}"))
    return keys


def _split(points: DataFrame, leaves: dict[int, int], dimensions: int) -> list[tuple[int, int, int, int]]:
    """For every node that must still split: (node, dimension, key at the weighted median, node of the upper part).

    The median is found by its digits: each pass sums bytes per digit inside the
    digits known so far.  Only one row per node comes back.
    """
    spark = points.sparkSession
    widths = [(F.max(F.shiftright(f"key{i}", 32)) - F.min(F.shiftright(f"key{i}", 32))).alias(f"w{i}") for i in range(dimensions)]
    search = []
    for row in points.groupBy("node").agg(F.sum("size").alias("total"), *widths).collect():
        count = leaves[row.node]
        if count > 1:
            widest = max(range(dimensions), key=lambda i: row[f"w{i}"])
            search.append((row.node, widest, 0, float(row.total * (count // 2) / count)))
    shift = sum(SEARCH_BITS) + LOW_BITS
    for bits in SEARCH_BITS if search else ():
        nodes = F.broadcast(spark.createDataFrame(search, "node int, dim int, known long, want double"))
        inside = points.join(nodes, "node").withColumn("key", F.array(*[f"key{i}" for i in range(dimensions)])[F.col("dim")])
        inside = inside.where(F.shiftright("key", shift) == F.col("known"))
        digit = F.shiftright("key", shift - bits).alias("digit")
        sums = inside.groupBy("node", "dim", "want", digit).agg(F.sum("size").alias("size"))
        upto = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("node").orderBy("digit")))
        found = upto.where("upto >= want").groupBy("node", "dim").agg(
            F.min(F.struct("digit", (F.col("want") - F.col("upto") + F.col("size")).alias("left"))).alias("at"))
        search = [(r.node, r.dim, r["at"].digit, r["at"].left) for r in found.collect()]
        shift -= bits
    return [(node, dim, known << LOW_BITS, node + leaves[node] // 2) for node, dim, known, _ in search]


def assign_shards(docs: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """Add ``size`` and ``shard`` (0 to ``shards - 1``) to documents with ``doc_id, text`` and the named metadata.

    Every node of the tree splits at the byte-weighted median of its widest
    dimension, until one shard is left.  Ties are broken by a hash of doc_id, so
    a source, or a group of copies, that holds much of the corpus is split as
    well.  Nulls come first in their dimension.  Own columns replace columns of
    the same name.  The tree has one node per shard, which is what is broadcast.
    """
    keys = _keys(docs, dimensions)
    points = stored(docs.select(text_size().alias("size"), *keys), "points").withColumn("node", F.lit(0))
    names = [f"_key{i}" for i in range(len(dimensions))]
    placed = docs.withColumns({"size": text_size(), "shard": F.lit(0), **dict(zip(names, keys))})
    leaves = {0: shards}
    while max(leaves.values()) > 1:
        rules = _split(points, leaves, len(dimensions))
        if not rules:
            break
        table = F.broadcast(docs.sparkSession.createDataFrame(rules, "_node int, _dim int, _from long, _upper int"))

        def moved(rows: DataFrame, node: str, columns: list[str]) -> DataFrame:
            upper = F.array(*columns)[F.col("_dim")] >= F.col("_from")
            return rows.join(table, F.col(node) == F.col("_node"), "left").withColumn(
                node, F.when(upper, F.col("_upper")).otherwise(F.col(node))).drop("_node", "_dim", "_from", "_upper")

        points = moved(points, "node", [f"key{i}" for i in range(len(dimensions))])
        placed = moved(placed, "shard", names)
        leaves = {n: c for node, count in leaves.items() for n, c in
                  (((node, count // 2), (node + count // 2, count - count // 2)) if count > 1 else ((node, count),))}
    return placed.drop(*names)


def _dealt(placed: DataFrame, shards: int, task_bytes: int) -> DataFrame:
    """Deal each shard to tasks by ranges of doc_id, as many per shard as its bytes need.

    A shard's documents are alike in length, so ranges with equally many of them have about equal bytes.
    The ranges are as many as the tasks.
    """
    total = placed.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * task_bytes)))
    part = F.lit(0)
    if parts > 1:
        cuts = placed.groupBy("shard").agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts).alias("_cuts"))
        placed = placed.join(F.broadcast(cuts), "shard").select(*placed.columns, "_cuts")
        part = F.greatest(F.size(F.filter("_cuts", lambda cut: cut < F.col("doc_id"))), F.lit(0))
    return placed.repartitionById(shards * parts, (F.col("shard") * parts + part).cast("int")).drop("_cuts")


def write_shards(docs: DataFrame, shards: int, dimensions: list[str], folder: str, task_bytes: int = 32 << 20) -> DataFrame:
    """Write documents into one folder per shard, in order of doc_id, and return them as read back.

    Adds ``size, shard`` and ``slot``, the document's place in its shard, gapless
    from 0.  Each task writes about ``task_bytes`` of one shard; a slot is the place within
    the task plus the rows that earlier tasks wrote to the shard.  Documents without a doc_id come first.
    """
    placed = assign_shards(docs, shards, dimensions)
    ordered = _dealt(placed, shards, task_bytes).sortWithinPartitions("shard", "doc_id")
    ordered = ordered.withColumn("slot", F.monotonically_increasing_id())
    ordered.write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(ordered.schema).parquet(folder).withColumn("_part", F.shiftright("slot", 33))
    firsts = written.groupBy("shard", "_part").agg(F.min("slot").alias("_first"))
    before = running_totals(written.select("shard", "_part", F.lit(1).alias("_one")), "_part", ["shard"], "_one", "_before")
    offsets = F.broadcast(firsts.join(before, ["shard", "_part"]).select(
        "shard", "_part", (F.col("_before") - F.col("_first")).alias("_offset")))
    return written.join(offsets, ["shard", "_part"]).withColumn("slot", F.col("slot") + F.col("_offset")).drop("_part", "_offset")


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents table into 16 shards of near-equal bytes and list its documents as read back."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    shards = write_shards(docs, 16, ["source", "lang", "n_chars"], f"{work_folder(spark, 'llm')}/shards")
    return shards.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
