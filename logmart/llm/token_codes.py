"""Token ids as directly addressable codes: any token can be read without decoding those before it.

An id is cut into chunks of 8 bits, lowest first.  Level 0 holds the first
chunk of every id and a bitmap of the ids that continue; the next level holds
one chunk for each of those only, and so on.  The place of an id on the next
level is the number of set bits before it, which a directory of running counts
and one short count give.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from logmart.llm.word_encoder import WordEncoder
from logmart.llm.workers import kept_in_worker
from logmart.session import work_folder

RANK_BITS = 512
SEGMENT_TOKENS = 1 << 18
CHARS_AT_ONCE = 1 << 20
LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"
SEGMENTS = f"part int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, levels {LEVELS}"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Ids as levels of chunks, continuation bitmaps and rank directories."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)))[:-1]]) if len(more) else []
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": bitmap.tobytes(),
                       "ranks": np.array(before, dtype="<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a packed sequence."""
    rest = np.empty(0, dtype=np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], dtype=np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], dtype=np.uint8), count=len(ids), bitorder="little").view(bool)
        ids[more] |= rest << 8
        rest = ids
    return rest


def token(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place, read from its own chunks and counts only."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        if not level["more"][place >> 3] >> (place & 7) & 1:
            return value
        start = place // RANK_BITS
        bits = int.from_bytes(level["more"][start * RANK_BITS // 8:(place >> 3) + 1], "little")
        before = (bits & ((1 << (place - start * RANK_BITS)) - 1)).bit_count()
        place = int.from_bytes(level["ranks"][4 * start:4 * start + 4], "little") + before
    raise IndexError("the last level continues")


def _segments(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(tokenizer, lambda: WordEncoder(tokenizer))  # later tasks find the words of earlier ones
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        texts: list[str] = []

        def encode() -> None:
            found, lengths = encoder.encode(texts)
            ids.append(np.insert(found, np.cumsum(lengths), end_id))
            counts.append(lengths + 1)
            texts.clear()

        def segment() -> pa.RecordBatch:
            nonlocal start
            row = np.concatenate(ids)
            batch = pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(row)], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
                pa.array([pack(row)], kind)], ["part", "part_start", "n_tokens", "doc_ids", "doc_tokens", "levels"])
            start += len(row)
            for held in (doc_ids, ids, counts):
                held.clear()
            return batch

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= CHARS_AT_ONCE:
                    encode()
                    held = 0
                    if sum(map(len, ids)) >= SEGMENT_TOKENS:
                        yield segment()
        if texts:
            encode()
        if ids:
            yield segment()

    return work


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode ``doc_id, text`` and write the ids in ascending doc_id order, ``end_id`` after each document.

    ``folder/segments`` holds runs of whole documents, ``folder/parts`` the
    first token of each run of segments.  ``tokenizer`` is a tokenizer file that
    every executor can read.  A null text counts as empty; rows without a doc_id
    come first; rows that share one follow each other in order of their text.
    Other columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_segments(tokenizer, end_id), SEGMENTS).write.parquet(f"{folder}/segments")
    sums = docs.sparkSession.read.parquet(f"{folder}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_token")).write.parquet(f"{folder}/parts")


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The written segments with ``start``, the number of tokens before each; one small row per part is broadcast."""
    parts = spark.read.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/segments").join(F.broadcast(parts), "part").withColumn(
        "start", F.col("first_token") + F.col("part_start"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, counts, levels in zip(*(batch[c] for c in ("start", "doc_ids", "doc_tokens", "levels"))):
            ids, counts = unpack(levels.as_py()).astype("<u4"), np.array(counts.as_py(), dtype=np.int64)
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids.as_py(), pa.int64()), pa.array(start.as_py() + ends - counts), pa.array(counts),
                pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per written document: ``doc_id, start, n_tokens, ids_crc32``, the checksum taken over its ids as read back."""
    return read_segments(spark, folder).select("start", "doc_ids", "doc_tokens", "levels").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(spark: SparkSession, folder: str, places: list[int]) -> dict[int, int]:
    """The ids at a few places of the whole sequence, each read from its own segment without decoding it."""
    wanted = spark.createDataFrame([(p,) for p in places], "place long")
    rows = read_segments(spark, folder).join(
        F.broadcast(wanted), (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + F.col("n_tokens")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [token(levels.as_py(), place.as_py() - start.as_py())
                   for levels, place, start in zip(batch["levels"], batch["place"], batch["start"])]
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(ids, pa.int64())], ["place", "id"])

    return {r.place: r.id for r in rows.select("levels", "place", "start").mapInArrow(pick, "place long, id long").collect()}


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents table as token codes and list its documents as read back."""
    folder = f"{work_folder(spark, 'llm')}/tokens"
    write_tokens(spark.read.parquet(f"{source}/documents.parquet"),
                 f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2, folder)
    return read_documents(spark, folder)
