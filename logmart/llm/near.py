"""Links between near-equal items that share buckets, found without writing out all pairs of a bucket.

Every item has a bit sketch whose Hamming distance estimates how alike two
items are.  Buckets of any size are cut into blocks, and a task compares the
sketches of one pair of blocks.  It proposes just enough pairs to connect
whatever looks alike, and these are confirmed exactly.  Where items that look
alike, directly or through others, still are in different parts, a second pass
compares them exactly, again block by block, so that no link between two parts
is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmart.llm.components import components
from logmart.llm.tables import stored, whole_groups
from logmart.llm.workers import free_kept

BLOCK_ROWS = 2_000
EXACT_ROWS = 1_000
SMALL_GROUP = 32
PAIRS_AT_ONCE = 1_000_000


class Comparison(Protocol):
    """Exact comparison of items: ``prepared`` readies a column of them once, ``linked`` judges pairs by row number."""

    def prepared(self, items: pa.Array) -> object: ...

    def linked(self, prepared: object, left: np.ndarray, right: np.ndarray) -> np.ndarray: ...


def in_blocks(members: DataFrame, group: str, size: str, item: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``own, low, high``: the row's block and each pair of blocks it takes part in.

    ``size`` is the group's row count.  Two rows of a group meet in exactly one
    pair of blocks that is named by their own two blocks.
    """
    blocks = F.ceil(F.col(size) / block_rows).cast("int")
    cut = members.withColumn("own", F.pmod(F.xxhash64(F.lit(11), item), blocks).cast("int"))
    other = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return other.withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")}).drop("_other")


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each group of equal keys begins in a sorted table."""
    columns = [table[k].to_numpy() for k in keys]
    return np.concatenate([[0], np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1])


def _bits(column: pa.ChunkedArray) -> np.ndarray:
    """The sketches of a table as rows of 64-bit words."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return np.frombuffer(b"".join(flat.to_pylist()), dtype=np.uint64).reshape(len(column), -1)


def _small_group_pairs(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs inside each small group, a bounded number at a time."""
    rows = np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    later = np.repeat(starts + sizes, sizes) - rows - 1
    cuts = np.searchsorted(np.cumsum(later), np.arange(PAIRS_AT_ONCE, later.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
    for r, n in zip(np.split(rows, cuts), np.split(later, cuts)):
        if n.sum():
            left = np.repeat(r, n)
            yield left, left + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _spanning_pairs(bits: np.ndarray, most: int) -> tuple[list[int], list[int]]:
    """Pairs of a closest-first spanning forest over all pairs at most ``most`` bits apart."""
    count = len(bits)
    best = np.full(count, np.iinfo(np.int64).max)
    near = np.zeros(count, dtype=np.int64)
    open_ = np.ones(count, dtype=bool)
    left, right, at = [], [], 0
    for _ in range(count - 1):
        open_[at] = False
        best[at] = np.iinfo(np.int64).max
        apart = np.bitwise_count(bits ^ bits[at]).sum(axis=1, dtype=np.int64)
        closer = open_ & (apart < best)
        best[closer] = apart[closer]
        near[closer] = at
        at = int(np.argmin(best))
        if best[at] <= most:
            left.append(int(near[at]))
            right.append(at)
    return left, right


def _pairs(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Distinct pairs, the smaller node first."""
    pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _proposals(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The work of one task on sorted blocks: pairs at most ``most`` bits apart that connect whatever looks alike."""
    keys = ["bucket", "low", "high"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for table in whole_groups(batches, keys):
            node, bits = table["node"].to_numpy(), _bits(table["bits"])
            starts = group_starts(table, keys)
            sizes = np.diff(np.append(starts, len(node)))
            small = (sizes > 1) & (sizes <= SMALL_GROUP)
            for left, right in _small_group_pairs(starts[small], sizes[small]):
                keep = np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1, dtype=np.int64) <= most
                yield _pairs(node[left[keep]], node[right[keep]])
            for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
                left, right = _spanning_pairs(bits[start:start + size], most)
                yield _pairs(node[start + np.array(left, dtype=np.int64)], node[start + np.array(right, dtype=np.int64)])

    return work


def _confirmed(pairs: DataFrame, items: DataFrame, comparison: Comparison) -> DataFrame:
    """Keep the pairs that are linked."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                prepared = comparison.prepared(pa.concat_arrays([part["x"], part["y"]]))
                rows = np.arange(part.num_rows)
                yield part.select(["a", "b"]).filter(pa.array(comparison.linked(prepared, rows, rows + part.num_rows)))

    return pairs.join(items.toDF("a", "x"), "a").join(items.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(
        work, "a long, b long")


def _joining(most: int, comparison: Comparison) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The work of one task on items that look alike but are in different parts: one exact link per pair of parts that has one."""
    keys = ["family", "low", "high"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for table in whole_groups(batches, keys, 2 * EXACT_ROWS):
            node, label, bits = table["node"].to_numpy(), table["label"].to_numpy().copy(), _bits(table["bits"])
            prepared = comparison.prepared(table["item"].combine_chunks())
            left, right = [], []
            starts = group_starts(table, keys)
            for start, end in zip(starts, np.append(starts[1:], len(node))):
                names = label[start:end]
                for i in range(end - start - 1):
                    apart = np.bitwise_count(bits[start + i + 1:end] ^ bits[start + i]).sum(axis=1, dtype=np.int64)
                    near = np.flatnonzero((apart <= most) & (names[i + 1:] != names[i]))
                    for j in near[np.argsort(apart[near], kind="stable")] + i + 1:
                        if names[i] != names[j] and comparison.linked(prepared, np.array([start + i]), np.array([start + j]))[0]:
                            left.append(node[start + i])
                            right.append(node[start + j])
                            names[names == names[j]] = names[i]
            if left:
                yield _pairs(np.array(left), np.array(right))

    return work


def _between_parts(families: DataFrame, parts: DataFrame, sketches: DataFrame, items: DataFrame, most: int,
                   comparison: Comparison) -> DataFrame:
    """Links between different parts of one family, a family being all that looks alike directly or through others.

    The largest part of a family is never compared with itself: its blocks only
    meet those of the other parts.
    """
    named = families.join(parts.withColumnRenamed("component", "label"), "node", "left").select(
        F.col("component").alias("family"), "node", F.coalesce("label", "node").alias("label"))
    sizes = named.groupBy("family", "label").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("main_rows"), F.sum("n").alias("rows"))
    open_ = named.join(sizes.where("rows > main_rows"), "family")
    main = F.col("label") == F.col("main")
    other_blocks = F.ceil((F.col("rows") - F.col("main_rows")) / EXACT_ROWS).cast("int")
    main_blocks = F.ceil(F.col("main_rows") / EXACT_ROWS).cast("int")
    own = F.when(main, other_blocks + F.pmod(F.xxhash64("node"), main_blocks)).otherwise(F.pmod(F.xxhash64("node"), other_blocks)).cast("int")
    meets = F.sequence(F.lit(0), F.when(main, other_blocks).otherwise(other_blocks + main_blocks) - 1)
    blocks = open_.withColumn("own", own).withColumn("_other", F.explode(meets)).withColumns(
        {"low": F.least("own", "_other"), "high": F.greatest("own", "_other")})
    keys = ["family", "low", "high"]
    rows = blocks.select(*keys, "node", "label").join(sketches, "node").join(items.toDF("node", "item"), "node")
    return rows.select(*keys, "node", "label", "bits", "item").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _joining(most, comparison), "a long, b long")


def linked_parts(bucketed: DataFrame, sketches: DataFrame, most: int, items_of: Callable[[DataFrame], DataFrame],
                 comparison: Comparison) -> DataFrame:
    """Components of the links between nodes that share a bucket.

    ``bucketed`` is ``bucket, node``, ``sketches`` one row ``node, bits`` per node,
    ``most`` the largest Hamming distance of a look-alike pair.  ``items_of``
    gives the items (two columns: node, item) of a table of nodes, for
    ``comparison`` to judge.  Returns ``node, component`` for nodes with a link.
    """
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = in_blocks(bucketed.join(sizes, "bucket").join(sketches, "node"), "bucket", "size", "node")
    keys = ["bucket", "low", "high"]
    proposed = stored(members.select(*keys, "node", "bits").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _proposals(most), "a long, b long").distinct(), "proposed_pairs")
    families = stored(components(proposed), "families")
    items = stored(items_of(families.select("node")), "compared_items")
    links = stored(_confirmed(proposed, items, comparison), "links")
    parts = stored(components(links), "parts")
    return components(links.union(stored(_between_parts(families, parts, sketches, items, most, comparison), "later_links")))
