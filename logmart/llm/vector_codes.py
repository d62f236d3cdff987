"""Short codes for embeddings: every part of a vector is replaced by its nearest entry in a fitted codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.llm.cover_tree import Level, grow, nearest_runs
from logmart.llm.tables import stored
from logmart.llm.vectors import is_finite, matrix, whole_numbers

BLOCK_ROWS = 2_048

LEVELS = "array<struct<starts: binary, centres: binary, radii: binary>>"
BLOCKS = f"vec_ids array<long>, labels array<string>, numbers binary, trees array<struct<places: binary, levels: {LEVELS}>>"
_LEVEL = pa.struct([("starts", pa.binary()), ("centres", pa.binary()), ("radii", pa.binary())])
_TREES = pa.list_(pa.struct([("places", pa.binary()), ("levels", pa.list_(_LEVEL))]))


def _packed(points: np.ndarray) -> dict[str, object]:
    order, levels = grow(points)
    return {"places": order.astype(np.int32).tobytes(), "levels": [
        {"starts": x.starts.astype(np.int32).tobytes(), "centres": x.centres.astype(np.int32).tobytes(), "radii": x.radii.tobytes()}
        for x in levels]}


def _unpacked(tree: dict[str, object], width: int) -> tuple[np.ndarray, list[Level]]:
    levels = [Level(np.frombuffer(x["starts"], np.int32), np.frombuffer(x["centres"], np.int32).astype(np.int64).reshape(-1, width),
                    np.frombuffer(x["radii"])) for x in tree["levels"]]
    return np.frombuffer(tree["places"], np.int32), levels


def _planted(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of vectors with one cover tree per part."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                numbers = matrix(rows["numbers"])
                trees = [_packed(points) for points in np.split(numbers, parts, axis=1)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([rows["label"].to_pylist()], pa.list_(pa.string())),
                    pa.array([numbers.astype(np.int32).tobytes()], pa.binary()), pa.array([trees], _TREES)], ["vec_ids", "labels", "numbers", "trees"])

    return work


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[dict[str, object], np.ndarray]]:
    """The rows of a batch of blocks, each with its vectors."""
    for at in range(batch.num_rows):
        block = {name: batch[name][at].as_py() for name in batch.schema.names}
        yield block, np.frombuffer(block["numbers"], np.int32).astype(np.int64).reshape(-1, width)


def _summed(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count and sum of the points nearest to every entry, one set of rows per task."""
    parts, entries, width = books.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            for block, numbers in _blocks(batch, parts * width):
                for part, tree in enumerate(block["trees"]):
                    order, levels = _unpacked(tree, width)
                    points = numbers[order, part * width:(part + 1) * width]
                    starts, found, _ = nearest_runs(points, levels, books[part])
                    ends = np.append(starts[1:], len(points))
                    running = np.concatenate([np.zeros((1, width), dtype=np.int64), points.cumsum(axis=0)])
                    np.add.at(counts[part], found, ends - starts)
                    np.add.at(sums[part], found, running[ends] - running[starts])
        part, entry, place = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, sums.ravel(), np.repeat(counts.ravel(), width))],
                                         ["part", "entry", "place", "total", "n"])

    return work


def _coded(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every vector's code and squared distance from what the code stands for."""
    parts, _, width = books.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, numbers in _blocks(batch, parts * width):
                codes, error = np.zeros((len(numbers), parts), dtype=np.uint8), np.zeros(len(numbers), dtype=np.int64)
                for part, tree in enumerate(block["trees"]):
                    order, levels = _unpacked(tree, width)
                    points = numbers[order, part * width:(part + 1) * width]
                    starts, found, _ = nearest_runs(points, levels, books[part])
                    found = np.repeat(found, np.diff(np.append(starts, len(points))))
                    codes[order, part] = found
                    error[order] += ((points - books[part][found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["vec_ids"], pa.int64()), pa.array(block["labels"], pa.string()),
                    pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return work


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, factor: int = 4096) -> DataFrame:
    """Fit one codebook per part of the vectors and encode every vector (``vec_id, embedding, label``) with them.

    Numbers are taken times ``factor``, rounded down.  Codebooks start from the vectors
    with the smallest vec_ids and are moved to the mean of their points
    ``rounds`` times, over all vectors.  Returns ``vec_id, code`` (two hex digits per
    part), ``error`` (squared distance of the vector from its code's entries),
    ``label_error`` (summed over equal labels, null being one) and
    ``codebooks_sha256``.

    Each block of vectors gets its cover trees once; a round reads them from the
    shared folder and returns only counts and sums.  A vector that is null or
    holds a null or non-finite number is left out, and so is one whose length is
    not that of the smallest vec_id's or not a multiple of ``parts``.  Repeated
    rows and vec_ids stay, one result each; rows without a vec_id count as last.
    There may be fewer usable vectors than ``entries``, or none.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = vectors.where(is_finite("embedding")).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), whole_numbers("embedding", factor).alias("numbers")
    ).where((F.size("numbers") > 0) & (F.size("numbers") % parts == 0))
    order = [F.col("vec_id").asc_nulls_last(), "numbers"]
    first = finite.orderBy(*order).limit(1).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    kept = finite.where(F.size("numbers") == len(first[0].numbers))
    start = np.array([r.numbers for r in kept.orderBy(*order).limit(entries).collect()], dtype=np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    blocks = stored(kept.select("vec_id", "label", "numbers").mapInArrow(_planted(parts), BLOCKS), "vector_trees")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_summed(books), "part long, entry long, place long, total long, n long").groupBy(
            "part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        books = books.copy()
        for r in sums.collect():  # as many rows as the codebooks have numbers
            books[r.part, r.entry, r.place] = r.total // r.n
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = stored(blocks.mapInArrow(_coded(books), "vec_id long, label string, code string, error long"), "vector_codes")
    totals = stored(found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return found.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Codes of the embeddings table."""
    return compress_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
