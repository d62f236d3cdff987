"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.llm.near import linked_parts
from logmart.llm.shingles import mixed, shingle_sets, text_chunks
from logmart.llm.tables import stored
from logmart.llm.workers import free_kept


@dataclass(frozen=True)
class NearText:
    """When two documents count as near duplicates, and how they are searched.

    Documents link when their sets of ``words``-word shingles overlap by at
    least ``percent`` of their union.  ``bands`` bands of ``rows`` MinHash
    samples each find candidates: a pair at 80 percent is missed by all 32
    bands of 5 with a chance of 3 in a million.  All ``samples`` go into an odd
    sketch of ``parity_bits`` bits.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    samples: int = 256
    parity_bits: int = 1024

    def most_bits_apart(self, deviations: float = 4.0) -> int:
        """The largest sketch distance of a pair at the threshold, with room for sampling error."""
        unlike = 1 - self.percent / 100
        flips = 2 * self.samples * unlike
        kept = math.exp(-2 * flips / self.parity_bits)
        expected = self.parity_bits / 2 * (1 - kept)
        sampling = 2 * kept * math.sqrt(self.samples * unlike * (1 - unlike))
        folding = math.sqrt(self.parity_bits / 4 * (1 - kept ** 2))
        return math.ceil(expected + deviations * math.hypot(sampling, folding))


def min_samples(sets: list[np.ndarray], samples: int) -> np.ndarray:
    """``samples`` MinHash values of each non-empty set, one row per set."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 2**32, samples, dtype=np.uint32)
    return np.stack([np.minimum.reduceat(values * f + o, starts) for f, o in zip(factors, offsets)], axis=1)


def odd_sketches(samples: np.ndarray, bits: int) -> np.ndarray:
    """Fold each row of samples into ``bits`` parity bits: every sample flips the bit it hashes to."""
    place = mixed(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    counts = np.zeros((len(samples), bits), dtype=np.uint8)
    np.add.at(counts, (np.arange(len(samples))[:, None], place.astype(np.int64)), 1)
    return np.packbits(counts & 1, axis=1)


def _set_id(shingles: np.ndarray, doc_id: int | None) -> bytes | None:
    """16 bytes that name a set; an empty one is named by the 8 bytes of its doc_id, so that it only equals its own repeats."""
    if len(shingles):
        return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
    return None if doc_id is None else doc_id.to_bytes(8, "big", signed=True)


def _sketch(rule: NearText) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("bits", pa.binary())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        salt = mixed(np.arange(1, rule.bands + 1, dtype=np.uint64))
        for batch in batches:
            for start, texts in text_chunks(batch["text"]):
                sets = list(shingle_sets(texts, rule.words))
                ids = batch["doc_id"].slice(start, len(texts)).to_pylist()
                filled = [s for s in sets if len(s)]
                bands, bits = iter(()), iter(())
                if filled:
                    samples = min_samples(filled, rule.samples)
                    keys = np.broadcast_to(salt, (len(filled), rule.bands))
                    for r in range(rule.rows):
                        keys = mixed(keys * np.uint64(31) + samples[:, r:rule.bands * rule.rows:rule.rows])
                    bands = iter(keys.view(np.int64))
                    bits = (row.tobytes() for row in odd_sketches(samples, rule.parity_bits))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()),
                    batch["text_id"].slice(start, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s, i) for s, i in zip(sets, ids)], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([next(bits) if len(s) else None for s in sets], pa.binary()),
                ], schema=schema)

    return work


@dataclass(frozen=True)
class SetOverlap:
    """Compares texts by their full shingle sets."""

    rule: NearText

    def prepared(self, items: pa.Array) -> list[np.ndarray]:
        return [found for _, texts in text_chunks(items) for found in shingle_sets(texts, self.rule.words)]

    def linked(self, prepared: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both = np.array([len(np.intersect1d(prepared[i], prepared[j], assume_unique=True)) for i, j in zip(left, right)], dtype=np.int64)
        either = np.array([len(prepared[i]) + len(prepared[j]) for i, j in zip(left, right)], dtype=np.int64) - both
        return 100 * both >= self.rule.percent * either


def _marked(docs: DataFrame, rule: NearText) -> DataFrame:
    """The result of ``near_duplicates`` with ``text_id``, a hash of the row's text."""
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "text_id")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id"))
    sketches = stored(docs.mapInArrow(
        _sketch(rule), "doc_id long, text_id long, n_shingles long, set_id binary, bands array<long>, bits binary").withColumn(
        "row", F.monotonically_increasing_id()), "sketches")
    classes = stored(sketches.where("set_id is not null").groupBy("set_id").agg(F.min(first).alias("first")).withColumn(
        "node", F.monotonically_increasing_id()), "classes")
    heads = sketches.where("bands is not null").join(classes.select("node", F.col("first.row").alias("row")), "row")
    heads = stored(heads.select("node", "bands", "bits"), "class_sketches")

    def texts_of(nodes: DataFrame) -> DataFrame:
        """One text of each of some classes; their number grows with the corpus, so they are merged, never broadcast."""
        wanted = classes.join(nodes, "node").select("node", F.col("first.doc_id").alias("_id"), F.col("first.text_id").alias("_text_id"))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_id") == F.col("_text_id"))
        return docs.join(wanted.hint("merge"), same).groupBy("node").agg(F.min("text").alias("text"))

    parts = linked_parts(heads.select(F.explode("bands").alias("bucket"), "node"), heads.select("node", "bits"),
                         rule.most_bits_apart(), texts_of, SetOverlap(rule))
    named = stored(classes.join(parts, "node", "left").select("set_id", "first", F.coalesce("component", "node").alias("component")), "named_classes")
    groups = named.join(named.groupBy("component").agg(F.min("first").alias("leader")), "component").select("set_id", "leader")
    result = sketches.select("doc_id", "text_id", "n_shingles", "set_id", "row").join(groups, "set_id", "left")
    return result.select("doc_id", "text_id", "n_shingles", F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
                         F.coalesce(F.col("leader.row") == F.col("row"), F.lit(True)).alias("kept"))


def near_duplicates(docs: DataFrame, rule: NearText = NearText()) -> DataFrame:
    """Group documents (``doc_id, text``) that are near duplicates, directly or through others.

    Documents with equal shingle sets form one class first, so that thousands
    of copies cost as much as one; only one document of each class is compared
    with others.  Returns one row per input row: ``doc_id, n_shingles,
    component_id`` (smallest doc_id of the group, null if none has one), ``kept``
    (true for one row of the group, which has that doc_id).  Different texts that
    share a doc_id are compared each for itself and may be in different groups.
    A null or blank text links only with blank rows of the same doc_id, and
    without a doc_id with nothing.  Other columns are ignored.
    """
    return _marked(docs, rule).drop("text_id")


def drop_near_duplicates(docs: DataFrame, rule: NearText = NearText()) -> DataFrame:
    """One row of each near-duplicate group, with all its columns; repeated rows count as duplicates."""
    rows = _marked(docs, rule).groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id")).agg(
        F.count_if("kept").alias("_stay"), F.count("*").alias("_rows"))
    surplus = stored(rows.where("_stay < _rows"), "surplus_rows")
    repeated = surplus.where("_stay > 0")
    text_id = F.xxhash64("text")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_id == F.col("_text_id"))
    others = docs.join(surplus, same, "left_anti")
    if repeated.isEmpty():
        return others
    firsts = docs.join(repeated, same, "left_semi").withColumn("_text_id", text_id).dropDuplicates(["doc_id", "_text_id"])
    return others.union(firsts.select(docs.columns))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the documents table by four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"), NearText(words=4))
