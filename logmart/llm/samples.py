"""Bounded samples of labelled documents, to fit a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def in_fold(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is held out of fitting: by a checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id, text`` and ``label`` of about ``per_label`` documents of each value of ``labels`` (``doc_id, label``).

    The labels are thinned by a hash of doc_id before any text joins them, so
    their number is bounded, they can be broadcast, and no text is shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label).distinct()
    rates = known.groupBy(label).agg((per_label / F.count("*")).alias("_rate"))
    chosen = known.join(F.broadcast(rates), label).where(_place(5) < F.col("_rate")).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _place(seed: int) -> Column:
    """A number from 0 to 1 that depends on doc_id only; those of two seeds are independent."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1) / float(2**63)


def _most_each(wanted: list[float], most: float) -> float:
    """The most that each may take, so that all together take ``most`` and small ones get all they want."""
    for i, amount in enumerate(sorted(wanted)):
        share = most / (len(wanted) - i)
        if amount > share:
            return share
        most -= amount
    return float("inf")


def labelled_sample(docs: DataFrame, label: str, per_label: int, most_bytes: int = 40 << 20) -> list[Row]:
    """About ``per_label`` documents of each label value, chosen by a hash of doc_id, in order of doc_id.

    Rows with a null label or text are left out.  Where whole texts of that many
    documents would exceed ``most_bytes``, fewer are taken of the label values with
    the most bytes; a rare one stays whole.  The choice does not depend on that of
    ``labelled_texts``, so it thins its result as evenly as any other table.
    """
    usable = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", label)
    sizes = usable.groupBy(label).agg(F.count("*").alias("_n"), F.avg(F.octet_length("text")).alias("_bytes"))
    sizes = sizes.select(label, F.least(F.lit(1.0), per_label / F.col("_n")).alias("_rate"), "_n", "_bytes")
    most = _most_each([r[0] for r in sizes.select(F.col("_rate") * F.col("_n") * F.col("_bytes")).collect()], most_bytes)
    fitting = F.lit(most) / F.greatest(F.col("_n") * F.col("_bytes"), F.lit(1.0))
    chosen = usable.join(F.broadcast(sizes), label).where(_place(6) < F.least("_rate", fitting))
    return sorted(chosen.select("doc_id", "text", F.col(label).alias("label")).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text))
