"""Tables that a job keeps in the shared work folder, and numbering that no single task has to do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logmart.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    This cuts the lineage: what follows survives lost executors and does not
    repeat the work before it.
    """
    path = f"{work_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``keys`` into tables that hold whole groups only.

    At most one group and one batch more than ``rows`` are held at a time.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table[k].to_numpy() for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count -= cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def running_totals(ordered: DataFrame, part: str, group: list[str], amount: str, name: str) -> DataFrame:
    """Per part and group, the sum of ``amount`` over the group's earlier parts.

    ``ordered`` has been dealt into parts that follow one another; only one
    row per part and group enters the window.
    """
    sums = ordered.groupBy(*group, part).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*group, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(name))
