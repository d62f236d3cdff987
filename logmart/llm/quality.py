"""Document quality: what a text shows, weighed with what its site is known for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.llm.samples import labelled_sample, labelled_texts
from logmart.llm.tables import stored

CODES = np.arange(256)
UPPER = (CODES >= 65) & (CODES <= 90)
DIGIT = (CODES >= 48) & (CODES <= 57)
SENTENCE = np.isin(CODES, np.frombuffer(b".,;:?!'\"-()", dtype=np.uint8))
MARK = (CODES > 32) & (CODES < 127) & ~UPPER & ~DIGIT & ~((CODES >= 97) & (CODES <= 122)) & ~SENTENCE


def features(text: bytes) -> list[float]:
    """Shares of capitals, digits, sentence marks and other marks; how much words and lines vary; word and text length."""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    size = len(text)
    return [counts[UPPER].sum() / size, counts[DIGIT].sum() / size, counts[SENTENCE].sum() / size, counts[MARK].sum() / size,
            counts[ord("!")] / size, len(set(words)) / len(words) * len(words) ** 0.15, len(set(lines)) / len(lines),
            size / len(words), float(np.log(len(words)))]


class TextEvidence:
    """Log odds that a text is good, against even odds: an additive model over bins of each feature."""

    def __init__(self, texts: list[str], labels: list[int], bins: int = 12, ridge: float = 1.0, steps: int = 400):
        rows = [(features(t.encode()), y) for t, y in zip(texts, labels) if t.strip()]
        self.usable = len({y for _, y in rows}) == 2
        if not self.usable:
            return
        values, target = np.array([r for r, _ in rows]), np.array([y for _, y in rows], dtype=float)
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T]
        at = self._places(values)
        weight = np.where(target == 1, 0.5 / target.sum(), 0.5 / (1 - target).sum())
        self.weights, self.bias = np.zeros(sum(len(e) + 1 for e in self.edges)), 0.0
        for _ in range(steps):
            wrong = weight * (1 / (1 + np.exp(-self.weights[at].sum(axis=1) - self.bias)) - target)
            slope = np.bincount(at.ravel(), weights=np.repeat(wrong, at.shape[1]), minlength=len(self.weights))
            self.weights -= 2 * (slope + ridge / len(rows) * self.weights)
            self.bias -= 2 * wrong.sum()

    def _places(self, values: np.ndarray) -> np.ndarray:
        starts = np.cumsum([0, *(len(e) + 1 for e in self.edges)])[:-1]
        return np.stack([s + np.searchsorted(e, column, side="right") for s, e, column in zip(starts, self.edges, values.T)], axis=1)

    def of(self, texts: list[str | None]) -> list[float | None]:
        """The evidence of each text; None for a null or blank one."""
        found: list[float | None] = [0.0 if t and t.strip() else None for t in texts]
        filled = [i for i, e in enumerate(found) if e is not None]
        if self.usable and filled:
            odds = self.weights[self._places(np.array([features(texts[i].encode("utf-8", "replace")) for i in filled]))].sum(axis=1) + self.bias
            for i, value in zip(filled, odds):
                found[i] = float(value)
        return found


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(chance: Column) -> Column:
    held = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.log(held / (1 - held))


def prior_strength(groups: DataFrame, prior: str) -> float:
    """How many documents a group's ``prior`` counts as, fitted to all groups.

    ``groups`` has ``n, total, squares`` of the documents' chances.  The strength
    is the variance within groups over the variance between them, both estimated
    from all groups (method of moments).
    """
    mean = F.col("total") / F.col("n")
    row = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("n2"),
                     F.sum(F.col("squares") - F.col("n") * mean * mean).alias("within"),
                     F.sum(F.col("n") * (mean - F.col(prior)) ** 2).alias("between")).first()
    if row.groups > 1 and row.n > row.groups:
        within = row.within / (row.n - row.groups)
        between = (row.between - (row.groups - 1) * within) / (row.n - row.n2 / row.n)
        return min(1e6, max(1.0, within / between)) if between > 0 else 1e6
    return 1e6


def shrunken_mean(total: Column, n: Column, prior: Column, strength: float) -> Column:
    """Posterior mean of a group: its own mean and its prior, the latter counting as ``strength`` documents."""
    return (total + strength * prior) / (n + strength)


def score_quality(docs: DataFrame, labelled: DataFrame, host: str, path: str, per_label: int = 2_000) -> DataFrame:
    """Score documents (``doc_id, text`` and the columns named as ``host`` and ``path``).

    A text's evidence comes from a classifier fitted on about ``per_label``
    documents of each class of ``labelled`` (``doc_id, text, quality``).  Chances
    from evidence alone are summed by host and by path within the host; a host's
    posterior is drawn to the overall mean and a path's to its host's, the more
    the fewer documents it has.  The final score joins the text's evidence to its
    path's posterior from all other documents, so that no evidence counts twice.  Returns ``doc_id, evidence`` (log odds), ``host_prior,
    path_prior, score`` and ``kept`` (score of one half or more).  Null sites are
    sites of their own.  Null and blank texts score 0, are not kept and don't
    count for their site.  Without labels of both kinds the evidence is 0.
    """
    sample = labelled_sample(labelled, "quality", per_label)
    fitted = docs.sparkSession.sparkContext.broadcast(TextEvidence([r.text for r in sample], [int(r.label) for r in sample]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                evidence = pa.array(fitted.value.of(part["text"].to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["host"], part["path"], evidence], ["doc_id", "host", "path", "evidence"])

    named = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), "text")
    seen = stored(named.mapInArrow(work, "doc_id long, host string, path string, evidence double"), "evidence")
    chance = _chance(F.col("evidence"))
    paths = stored(seen.where("evidence is not null").groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum(chance).alias("total"), F.sum(chance * chance).alias("squares")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    overall = F.lit(0.5 if overall is None else overall)
    host_strength = prior_strength(hosts.withColumn("overall", overall), "overall")
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    paths = stored(paths.join(hosts, "host").withColumn(
        "host_prior", shrunken_mean(F.col("host_total"), F.col("host_n"), overall, host_strength)), "path_sums")
    path_strength = prior_strength(paths, "host_prior")
    own, one = F.coalesce(chance, F.lit(0.0)), F.col("evidence").isNotNull().cast("int")
    host_prior = shrunken_mean(F.col("host_total") - own, F.col("host_n") - one, overall, host_strength)
    path_prior = shrunken_mean(F.col("total") - own, F.col("n") - one, F.col("host_prior"), path_strength)
    score = F.coalesce(_chance(F.col("evidence") + _log_odds(F.col("path_prior"))), F.lit(0.0))
    placed = seen.join(paths.drop("host_prior"), ["host", "path"], "left").withColumn("host_prior", host_prior).withColumn("path_prior", path_prior)
    return placed.select("doc_id", "evidence", "host_prior", "path_prior", score.alias("score"), (score >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document; its source is the host, and the source's documents in one language are a path."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    return score_quality(docs, labelled_texts(docs, labels, "quality", 2_000), "source", "lang")
