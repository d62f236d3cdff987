"""Toxicity of whole documents: a recurrent network scores every overlapping window."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.llm.recurrent import RecurrentScorer, windows, words_of
from logmart.llm.samples import in_fold, labelled_sample, labelled_texts

WINDOW = 64
STRIDE = 48
WINDOWS_AT_ONCE = 1024
MOST_WORDS = 300_000


class ToxicityModel:
    """A fitted scorer with the two numbers that turn a document's highest window into a probability."""

    def __init__(self, scorer: RecurrentScorer, slope: float = 1.0, offset: float = 0.0):
        self.scorer, self.slope, self.offset = scorer, slope, offset
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.table = np.zeros((1024, 2 * self.scorer.width), np.float32)

    def _numbered(self, words: list[bytes]) -> np.ndarray:
        """Row numbers of words in the table of input vectors, which learns new words."""
        found = list(map(self.numbers.get, words))
        if None in found:
            new = list({w for w, n in zip(words, found) if n is None})
            for i in range(0, len(new), 20_000):
                part = new[i:i + 20_000]
                first = len(self.numbers) + 1
                while first + len(part) > len(self.table):
                    self.table = np.concatenate([self.table, np.zeros_like(self.table)])
                self.table[first:first + len(part)] = self.scorer.inputs(part)[0]
                self.numbers.update(zip(part, range(first, first + len(part))))
            found = list(map(self.numbers.get, words))
        return np.array(found, dtype=np.int64)

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """The logit of each text's most toxic window; a text without words counts as one empty window."""
        if len(self.numbers) > MOST_WORDS:
            self.forget()
        best = np.full(len(texts), -np.inf)
        held, owners = [], []

        def score() -> None:
            numbers = np.concatenate(held).reshape(-1, WINDOW)
            mask = numbers > 0
            mask[:, 0] = True
            np.maximum.at(best, owners, self.scorer.forward(self.table[numbers], mask)[0])
            held.clear()
            owners.clear()

        for i, text in enumerate(texts):
            words = words_of(text)
            numbers = self._numbered(words)
            if len(words) < WINDOW:
                numbers = np.concatenate([numbers, np.zeros(WINDOW - len(words), dtype=np.int64)])
            for start in windows(len(words), WINDOW, STRIDE):
                held.append(numbers[start:start + WINDOW])
                owners.append(i)
                if len(held) == WINDOWS_AT_ONCE:
                    score()
        if held:
            score()
        return best

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.offset, -50, 50)))


def fit_toxicity(texts: list[str], labels: list[int], steps: int = 1_000, batch: int = 64, pace: float = 0.01,
                 embedding_pace: float = 0.003, fewest: int = 3) -> ToxicityModel:
    """Fit on document labels.

    Every window of a toxic document counts as toxic at first; then only those
    that the network itself finds toxic, and the highest of each document.
    Words and character runs of fewer than ``fewest`` documents take no part.  A
    fifth of the documents is kept aside to calibrate the highest window's logit.
    """
    scorer = RecurrentScorer()
    model = ToxicityModel(scorer)
    target = np.array(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        return ToxicityModel(scorer, 0.0, 5.0 if 1 in labels else -5.0)
    aside = np.zeros(len(texts), dtype=bool)
    for value in (0, 1):
        aside[np.flatnonzero(target == value)[4::5]] = True
    vocabulary: dict[bytes, int] = {}
    rows, owners = [], []
    documents: tuple[Counter[bytes], Counter[bytes]] = Counter(), Counter()
    for i in np.flatnonzero(~aside):
        words = words_of(texts[i])
        documents[target[i]].update(set(words))
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        for start in windows(len(words), WINDOW, STRIDE):
            rows.append((numbers[start:start + WINDOW] + [0] * WINDOW)[:WINDOW])
            owners.append(i)
    rows, owners = np.array(rows, dtype=np.int32), np.array(owners)
    names = [b"", *vocabulary]
    having = np.array([[documents[0][w], documents[1][w]] for w in vocabulary]).reshape(-1, 2)
    scorer.drop_rare(names[1:], having.sum(axis=1), fewest)
    scorer.start_from_counts(names[1:], having, np.bincount(target[~aside], minlength=2))
    random = np.random.default_rng(2)
    clean, toxic = np.flatnonzero(target[owners] == 0), np.flatnonzero(target[owners] == 1)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in scorer.weights.items()}
    squares = [0.0, 0.0]

    def inputs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        used, place = np.unique(numbers, return_inverse=True)
        vectors, source = scorer.inputs([names[u] for u in used[used > 0]] or [b"-"])
        if used[0] == 0:
            vectors = np.concatenate([np.zeros((1, vectors.shape[1]), np.float32), vectors])
        return vectors, place.reshape(numbers.shape), (source, used[0] == 0)

    for step in range(1, steps + 1):
        if step in (steps // 3, 2 * steps // 3):
            every = np.flatnonzero(target[owners] == 1)
            logits = np.concatenate([scorer.forward(v[p], rows[part] > 0)[0] for part in np.array_split(every, len(every) // 512 + 1)
                                     for v, p, _ in [inputs(rows[part])]])
            top = np.full(len(texts), -np.inf)
            np.maximum.at(top, owners[every], logits)
            toxic = every[(logits > 0) | (logits == top[owners[every]])]
        chosen = np.concatenate([random.choice(clean, batch // 2), random.choice(toxic, batch // 2)])
        numbers = rows[chosen]
        vectors, place, ((own, runs, counts), padded) = inputs(numbers)
        mask = numbers > 0
        mask[:, 0] = True
        logits, kept = scorer.forward(vectors[place], mask, keep=True)
        wrong = (1 / (1 + np.exp(-logits)) - target[owners[chosen]]).astype(np.float32) / batch
        grads, d_x = scorer.backward(wrong, kept)
        for name, grad in grads.items():
            first, second = moments[name]
            first += 0.1 * (grad - first)
            second += 0.001 * (grad * grad - second)
            scorer.weights[name] -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        d_words = np.zeros_like(vectors)
        np.add.at(d_words, place.ravel(), d_x.reshape(-1, d_x.shape[2]))
        d_words = d_words[1:] if padded else d_words
        if len(d_words) != len(own):
            continue
        width = scorer.width
        by_run = np.repeat(d_words[:, width:] / counts[:, None].astype(np.float32), counts, axis=0)
        for k, (table, at, grad) in enumerate(((scorer.word_vectors, own, d_words[:, :width]), (scorer.run_vectors, runs, by_run))):
            squares[k] += 0.01 * (float((grad * grad).mean()) - squares[k])
            scale = (squares[k] / (1 - 0.99 ** step)) ** 0.5 + 1e-8
            np.subtract.at(table, at, np.float32(embedding_pace / scale) * grad * table[at].any(axis=1, keepdims=True))
    model.forget()
    checks = np.flatnonzero(aside) if len(set(target[aside])) == 2 else np.arange(len(texts))
    model.slope, model.offset = calibrated(model.highest([texts[i] for i in checks]), target[checks])
    return model


def calibrated(logits: np.ndarray, target: np.ndarray, steps: int = 2_000) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled logits; the clean class weighs four times the toxic one."""
    spread = float(logits.std()) or 1.0
    scaled = (logits - logits.mean()) / spread
    weight = np.where(target == 1, 0.2 / max(1, target.sum()), 0.8 / max(1, (1 - target).sum()))
    slope, offset = 1.0, 0.0
    for _ in range(steps):
        wrong = weight * (1 / (1 + np.exp(-(slope * scaled + offset))) - target)
        slope, offset = slope - 2 * (float((wrong * scaled).sum()) + 1e-3 * slope), offset - 2 * float(wrong.sum())
    slope = max(slope, 1e-3)
    return slope / spread, offset - slope * float(logits.mean()) / spread


def score_toxicity(docs: DataFrame, labelled: DataFrame, per_label: int = 1_500) -> DataFrame:
    """Score every document (``doc_id, text``) from all its overlapping windows of words.

    The network is fitted on about ``per_label`` documents of each class of
    ``labelled`` (``doc_id, text, toxic``; null labels are left out).  Returns
    ``doc_id, score`` between 0 and 1.  Null and empty texts are scored as texts
    without words.  Without labels of both kinds every score is the same.
    Other columns are ignored.
    """
    sample = labelled_sample(labelled, "toxic", per_label)
    fitted = docs.sparkSession.sparkContext.broadcast(fit_toxicity([r.text for r in sample], [int(r.label) for r in sample]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fitted.value
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(model.probabilities(part["text"].to_pylist()), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learned from two of three parts of the labelled documents."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet").where(~in_fold(3, 1))
    found = score_toxicity(docs, labelled_texts(docs, labels, "toxic", 1_500))
    return found.select("doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
