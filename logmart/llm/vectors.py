"""What operators on embedding tables share: which vectors are usable, and their whole-number form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MOST = 1 << 26


def is_finite(embedding: str) -> Column:
    """Whether a vector is there and holds no null, infinite or undefined number."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def whole_numbers(embedding: str, factor: int) -> Column:
    """Each number times ``factor``, rounded down.

    Results beyond 2^26 either way are held there, so that sums of products of
    a few hundred of them are exact in 64 bits.
    """
    return F.transform(embedding, lambda x: F.floor(F.greatest(F.least(x.cast("double") * factor, F.lit(float(MOST))), F.lit(-float(MOST)))).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls, all of one length, as rows of 64-bit numbers."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().astype(np.int64).reshape(len(flat), -1)
