"""Hard negatives of anchor vectors: rows of another label that score nearly as high as rows of the anchor's own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logmart.llm.tables import stored
from logmart.llm.vectors import is_finite, matrix, whole_numbers

BLOCK_NUMBERS = 1 << 20
FIRST_DEPTH = 16
LOWEST, HIGHEST = -(1 << 62), 1 << 62


@dataclass(frozen=True)
class Mining:
    """What counts as a hard negative.

    An anchor is a row whose vec_id is divisible by ``anchor_every``.  Its
    ``positives`` best other rows of the same label each set a window, from
    ``least`` to ``most`` hundredths of their score, from which the ``negatives`` best rows of
    other labels are taken.  Scores are inner products of numbers times ``factor``, rounded down.
    """

    anchor_every: int = 50
    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95
    factor: int = 256


class SortedLists:
    """Vectors of one block with a list per dimension, sorted by value, for threshold search."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.order = vectors.argsort(axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.scored = 0

    def _read(self, anchor: np.ndarray, depth: int, end: int) -> tuple[np.ndarray, int]:
        """The rows of every list from ``depth`` to ``end``, and the most that a row further down can score.

        A list is read from its large values where the anchor's number is positive, from its small ones where it is negative.
        """
        up, down, last = anchor > 0, anchor < 0, len(self.ids)
        rows = np.concatenate([self.order[last - end:last - depth, up].ravel(), self.order[depth:end, down].ravel()])
        return rows, int(anchor[up] @ self.values[last - end, up] + anchor[down] @ self.values[end - 1, down])

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores, row numbers and scores of its ``k`` best allowed rows; ties go to smaller ids.

        Reading stops once no unread row can reach the k-th score of any window, nor its lower end.
        """
        seen, scores = np.zeros(len(self.ids), dtype=bool), np.zeros(len(self.ids), dtype=np.int64)
        depth, step = 0, FIRST_DEPTH
        while depth < len(self.ids):
            end = min(depth + step, len(self.ids))
            if anchor.any():
                rows, threshold = self._read(anchor, depth, end)
            else:  # every row scores 0
                rows, threshold = np.arange(len(self.ids)), LOWEST
            new = np.zeros(len(self.ids), dtype=bool)
            new[rows] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            scores[new] = self.vectors[new] @ anchor
            self.scored += len(new)
            known = scores[seen & allowed]
            if all(self._settled(known, low, high, k, threshold) for low, high in windows):
                break
            depth, step = end, 2 * step
        found = np.flatnonzero(seen & allowed)
        found = found[np.lexsort([self.ids[found], -scores[found]])]
        inside = [found[(scores[found] >= low) & (scores[found] <= high)][:k] for low, high in windows]
        return [(rows, scores[rows]) for rows in inside]

    @staticmethod
    def _settled(known: np.ndarray, low: int, high: int, k: int, threshold: int) -> bool:
        if threshold < low:
            return True
        inside = known[(known >= low) & (known <= high)]
        return len(inside) >= k and threshold < np.partition(inside, -k)[-k]


def _meetings(rows: DataFrame, anchors: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Deal both tables into blocks so that each anchor of a group meets each of its rows in exactly one pair of blocks.

    Blocks hold about ``BLOCK_NUMBERS`` numbers, those of anchors a quarter, however many rows one group has.
    """
    def blocks(table: DataFrame, name: str, numbers: int) -> DataFrame:
        return table.groupBy(*group).agg(F.ceil(F.sum(F.size("numbers")) / numbers).cast("int").alias(name))

    sizes = stored(blocks(rows, "row_blocks", BLOCK_NUMBERS).join(blocks(anchors, "anchor_blocks", BLOCK_NUMBERS // 4), group), "block_counts")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(17), "vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    dealt_rows = rows.join(sizes, group).withColumn("row_block", own("row_blocks")).withColumn("anchor_block", every("anchor_blocks"))
    dealt_anchors = anchors.join(sizes, group).withColumn("anchor_block", own("anchor_blocks")).withColumn("row_block", every("row_blocks"))
    return dealt_rows, dealt_anchors, [*group, "row_block", "anchor_block"]


def _searched(rows: DataFrame, anchors: DataFrame, group: list[str], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows per anchor, window and block: ``anchor_id, positive_id, positive_score, vec_id, score``.

    Each anchor has ``windows``, one per positive, with the lowest and highest score wanted.
    """
    rows, anchors, keys = _meetings(rows, anchors, group)

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[list, list, list, list, list]] = []
        if left.num_rows and right.num_rows:
            lists = SortedLists(matrix(left["numbers"]), left["vec_id"].to_numpy())
            _, codes = np.unique(np.array(left["label"].to_pylist() + right["label"].to_pylist()), return_inverse=True)
            labels, own = codes[:left.num_rows], codes[left.num_rows:]
            for at, (anchor_id, vector) in enumerate(zip(right["vec_id"].to_pylist(), matrix(right["numbers"]))):
                windows = right["windows"][at].as_py()
                allowed = (labels == own[at]) & (lists.ids != anchor_id) if same_label else labels != own[at]
                best = lists.best(vector, allowed, [(w["low"], w["high"]) for w in windows], k)
                for window, (places, scores) in zip(windows, best):
                    n = len(places)
                    found.append(([anchor_id] * n, [window["id"]] * n, [window["score"]] * n, lists.ids[places].tolist(), scores.tolist()))
        columns = [pa.array([x for part in found for x in part[i]], pa.int64()) for i in range(5)]
        return pa.Table.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    columns = [c for c in ("vec_id", "label", "numbers") if c not in keys]
    return rows.select(*keys, *columns).groupBy(*keys).cogroup(
        anchors.select(*keys, *columns, "windows").groupBy(*keys)).applyInArrow(
            work, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


def _first(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` best of what the blocks found per group, numbered from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Hard negatives of every anchor and positive in ``vectors`` (``vec_id, label, embedding``).

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``,
    rank 1 being the highest score; ties go to the smaller vec_id.  A positive
    without a row in its window has no result.

    Anchors meet all other rows, block by block.  In a block, Fagin's threshold
    search reads a sorted list per dimension and stops when no unread row can
    change the result, so it skips no row that belongs there.

    Rows with a null vec_id, label or vector, an empty vector, or a null or non-finite
    number take no part.  Of rows that share a vec_id, the one with the smallest
    label, then vector counts.  Vectors of different lengths are never
    compared.  Other columns are ignored.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding") & (F.size("embedding") > 0))
    rows = usable.select(F.col("vec_id").cast("long"), F.struct("label", whole_numbers("embedding", mining.factor).alias("numbers")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    rows = stored(rows.withColumn("length", F.size("numbers")), "labelled_vectors")
    anchors = stored(rows.where(F.col("vec_id") % mining.anchor_every == 0), "anchors")

    anyone = F.array(F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score"),
                              F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    near = _searched(rows, anchors.withColumn("windows", anyone), ["length", "label"], mining.positives, same_label=True)
    hundredths = F.col("score").cast("decimal(20,0)")
    window = F.struct(F.col("vec_id").alias("id"), "score", F.ceil(hundredths * mining.least / 100).cast("long").alias("low"),
                      F.floor(hundredths * mining.most / 100).cast("long").alias("high"))
    windows = stored(_first(near, ["anchor_id"], mining.positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window).alias("windows")), "score_windows")

    far = _searched(rows, anchors.join(windows, "vec_id"), ["length"], mining.negatives, same_label=False)
    return _first(far, ["anchor_id", "positive_id"], mining.negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
