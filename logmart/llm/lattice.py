"""Near-duplicate embeddings by hashing to cells of the E8 lattice."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.llm.near import group_starts, in_blocks, linked_parts
from logmart.llm.shingles import mixed
from logmart.llm.tables import stored, whole_groups


@dataclass(frozen=True)
class NearVectors:
    """When two vectors link, and how candidates are searched.

    A unit vector is projected to 8 dimensions in each of ``tables`` tables,
    divided by ``cell`` and hashed to its E8 lattice point and the ``probes``
    nearest other points.  At cosine 0.95 one table misses a pair with a chance
    of 0.44, all 12 with one of 5 in 100,000.  Larger inputs take smaller cells
    and more tables.  ``sign_bits`` random hyperplanes rule out most others.
    """

    cosine: float = 0.95
    tables: int = 12
    cell: float = 1.0
    probes: int = 4
    sign_bits: int = 256

    def most_bits_apart(self, deviations: float = 5.0) -> int:
        """The largest number of differing hyperplane signs of a linked pair, with room for sampling error."""
        share = float(np.arccos(self.cosine) / np.pi)
        return int(np.ceil(self.sign_bits * share + deviations * np.sqrt(self.sign_bits * share * (1 - share))))


def shortest_lattice_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of one, or eight of a half with an even number of minus signs."""
    pairs = [np.bincount([i, j], weights=[a, b], minlength=8)
             for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if np.sum(np.less(s, 0)) % 2 == 0]
    return np.array(pairs + halves)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose entries add up to an even number."""
    nearest = np.rint(points)
    error = points - nearest
    odd = np.flatnonzero(nearest.sum(axis=1) % 2 != 0)
    worst = np.abs(error[odd]).argmax(axis=1)
    nearest[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return nearest


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Decode rows of 8 numbers to their nearest E8 lattice points."""
    whole, half = _nearest_even_sum(points), _nearest_even_sum(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(units: np.ndarray, rule: NearVectors) -> np.ndarray:
    """Cell ids of unit vectors: per table the own lattice point and the nearest others."""
    random = np.random.default_rng(units.shape[1])
    around = shortest_lattice_vectors()
    found = []
    for table in range(rule.tables):
        points = units @ random.normal(size=(units.shape[1], 8)) / rule.cell
        own = nearest_lattice_point(points)
        order = np.argsort(-((points - own) @ around.T), axis=1, kind="stable")[:, :rule.probes]
        corners = np.concatenate([own[:, None], own[:, None] + around[order]], axis=1)
        ids = np.full(corners.shape[:2], units.shape[1] * 1000 + table, dtype=np.uint64)
        for axis in range(8):
            ids = mixed(ids * np.uint64(31) + (corners[:, :, axis] * 2).astype(np.int64).view(np.uint64))
        found.append(ids)
    return np.concatenate(found, axis=1).view(np.int64)


def _rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of a list column, for each length of vector; rows are all usable."""
    lengths = np.array([len(v) for v in column])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        values = np.asarray(column.take(pa.array(at)).flatten(), dtype=np.float64).reshape(-1, length)
        values = values / np.abs(values).max(axis=1, keepdims=True)
        yield at, values / np.linalg.norm(values, axis=1, keepdims=True)


def _hashed(rule: NearVectors) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, units in _rows(batch["embedding"]) if batch.num_rows else ():
                planes = np.random.default_rng([units.shape[1], 1]).normal(size=(units.shape[1], rule.sign_bits))
                bits = np.packbits(units @ planes > 0, axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch["node"].take(pa.array(at)), pa.array(list(cells(units, rule)), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in bits], pa.binary())], ["node", "cells", "bits"])

    return work


@dataclass(frozen=True)
class Cosine:
    """Compares vectors by their cosine in double precision; vectors of different lengths are not linked."""

    rule: NearVectors

    def prepared(self, items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(v) for v in items], dtype=np.int64)
        units = np.zeros((len(items), int(lengths.max(initial=0))))
        for at, rows in _rows(items) if len(items) else ():
            units[at, :rows.shape[1]] = rows
        return lengths, units

    def linked(self, prepared: tuple[np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths, units = prepared
        return (lengths[left] == lengths[right]) & ((units[left] * units[right]).sum(axis=1) >= self.rule.cosine)


def _counted(rule: NearVectors) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per pair of blocks of one component, how many vectors each vector links with."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["component", "low", "high"]):
            low, high = table["low"].to_numpy(), table["high"].to_numpy()
            starts = group_starts(table, ["component", "low", "high"])
            own, copies, node = (table[k].to_numpy() for k in ("own", "copies", "node"))
            vectors = table["embedding"].combine_chunks()
            total = np.zeros(len(node), dtype=np.int64)
            for start, end in zip(starts, np.append(starts[1:], len(node))):
                for at, units in _rows(vectors.slice(start, end - start)):
                    at = at + start
                    first = own[at] == low[start]
                    second = first if low[start] == high[start] else ~first
                    linked = units[first] @ units[second].T >= rule.cosine
                    if low[start] == high[start]:
                        np.fill_diagonal(linked, False)
                        total[at] = linked @ copies[at]
                    else:
                        total[at[first]] = linked @ copies[at[second]]
                        total[at[second]] = copies[at[first]] @ linked
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(total)], ["node", "others"])

    return work


def near_duplicate_vectors(vectors: DataFrame, rule: NearVectors = NearVectors()) -> DataFrame:
    """Group vectors (``vec_id, embedding``) whose cosine reaches the threshold, directly or through others.

    Equal vectors form one class first.  Returns one row per input row:
    ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable), ``kept`` (whether it is that vector).  A vector
    that is null, empty, all zeros, or holds a null or non-finite number links
    with nothing, nor do vectors of different lengths.  Rows without a vec_id
    stay, alone and kept; other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    classes = stored(usable.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector_classes")
    hashed = stored(classes.select("node", "embedding").mapInArrow(
        _hashed(rule), "node long, cells array<long>, bits binary"), "vector_cells")
    parts = stored(linked_parts(hashed.select(F.explode("cells").alias("bucket"), "node"), hashed.select("node", "bits"),
                                rule.most_bits_apart(), lambda nodes: classes.join(nodes, "node").select("node", "embedding"), Cosine(rule)), "vector_parts")
    sizes = parts.groupBy("component").agg(F.count("*").alias("size"))
    members = in_blocks(parts.join(sizes, "component").join(classes, "node"), "component", "size", "node")
    keys = ["component", "low", "high"]
    links = members.select(*keys, "own", "node", "copies", "embedding").repartition(*keys).sortWithinPartitions(
        *keys).mapInArrow(_counted(rule), "node long, others long").groupBy("node").agg(F.sum("others").alias("others"))
    named = classes.join(parts, "node", "left").join(links, "node", "left").select(
        "embedding", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    found = usable.join(named, "embedding").select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = vectors.where(~F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0),
                                      F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
