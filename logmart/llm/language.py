"""Language identification: averaged embeddings of hashed character runs and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmart.llm.samples import in_fold, labelled_sample
from logmart.llm.workers import free_kept

RUNS = (1, 2, 3, 4)
CHARS_AT_ONCE = 1 << 18
_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])


def subwords(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Bucket numbers of all runs of 1 to 4 characters of a text, for a bounded piece of it at a time.

    Letters are lower-cased, and whatever stands between words becomes one space.
    A text without a letter yields nothing.
    """
    for start in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[start:start + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        known = codes < len(_LETTER)
        letter = np.where(known, _LETTER[np.where(known, codes, 0)], True)
        rare = np.flatnonzero(~known)
        letter[rare] = [chr(c).isalpha() for c in codes[rare]]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32).astype(np.uint32)
        codes = np.concatenate([[32], codes[letter | np.concatenate([[False], letter[:-1]])], [32]]).astype(np.uint32)
        runs = []
        value = np.zeros(len(codes), dtype=np.uint32)
        for length in range(1, max(RUNS) + 1):
            value = value[:len(codes) - length + 1] * np.uint32(16777619) + codes[length - 1:] + np.uint32(length)
            if length in RUNS and len(value):
                runs.append(((value * np.uint32(2654435761)) >> np.uint32(7)) % np.uint32(buckets))
        yield np.concatenate(runs)


@dataclass(frozen=True)
class LanguageModel:
    """What each bucket adds to the score of every language and, in as many columns again, to the text's familiarity with it.

    ``scale`` calibrates the scores and ``reject`` is the least trusted one.
    Familiarity is the mean log frequency of a text's runs in a language;
    ``familiar`` holds the least that texts of each language have.
    """

    languages: list[str]
    tables: np.ndarray
    bias: np.ndarray
    familiar: np.ndarray
    scale: float = 1.0
    reject: float = 0.0

    def measure(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Calibrated probability of each language and familiarity with it, over the whole text; None without a letter."""
        total, count = np.zeros(self.tables.shape[1]), 0
        for runs in subwords(text or "", len(self.tables)):
            total += self.tables.take(runs, axis=0).sum(axis=0, dtype=np.float64)
            count += len(runs)
        if not count or not self.languages:
            return None
        means = total / count
        logits = self.scale * (means[:len(self.languages)] + self.bias)
        odds = np.exp(logits - logits.max())
        return odds / odds.sum(), means[len(self.languages):]

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether to accept it."""
        found = self.measure(text)
        if found is None:
            return "und", 0.0, not self.languages
        odds, familiarity = found
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), bool(odds[best] >= self.reject and familiarity[best] >= self.familiar[best])


def run_frequencies(texts: list[str], target: np.ndarray, languages: int, buckets: int) -> np.ndarray:
    """Log frequency of each bucket in each language, every text counting alike; a tenth is spread over all buckets."""
    totals = np.zeros((languages, buckets))
    for text, label in zip(texts, target):
        counts = np.zeros(buckets)
        for runs in subwords(text, buckets):
            counts += np.bincount(runs, minlength=buckets)
        totals[label] += counts / max(1.0, counts.sum())
    shares = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
    return np.log(0.9 * shares + 0.1 / buckets).T.astype(np.float32)


def least_familiar(familiarity: np.ndarray, truth: np.ndarray, error: float) -> np.ndarray:
    """The least familiarity at which a text passes as each language.

    Every text stands once for its own language and once, with that language
    left out, for one that was never learned.  The limit is where the two are
    told apart best, but no language loses more than ``error`` of its texts.
    """
    rows = np.arange(len(truth))
    own = familiarity[rows, truth]
    others = familiarity.copy()
    others[rows, truth] = -np.inf
    limit = np.inf
    if familiarity.shape[1] > 1:
        values = np.concatenate([own, others.max(axis=1)])
        order = np.argsort(values, kind="stable")
        values, known = values[order], order < len(own)
        lost = np.cumsum(known)[:-1] + np.cumsum(~known[::-1])[::-1][1:]
        at = int(np.argmin(lost))
        limit = (values[at] + values[at + 1]) / 2
    lowest = [np.quantile(own[truth == i], error, method="lower") if (truth == i).any() else np.inf for i in range(familiarity.shape[1])]
    return np.minimum(lowest, limit)


def fit_languages(texts: list[str], labels: list[str], buckets: int = 1 << 16, width: int = 16, snippets: int = 30_000,
                  rate: float = 2.0, error: float = 0.01) -> LanguageModel:
    """Fit by stochastic gradient descent on random snippets of 10 to 300 characters.

    A fifth of each language's texts is kept aside to calibrate: first the scale
    that fits their labels best, then the lowest score at which at most ``error``
    of the predictions are wrong, or as few as can be; what scores below it is to
    be rejected.  So is a text too unfamiliar for its language, as texts are whose
    own language was not learned.  Where no language has two texts, there is
    nothing to calibrate with, and no text with a letter is rejected.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0), dtype=np.float32), np.zeros(0), np.zeros(0))
    random = np.random.default_rng(3)
    target = np.array([languages.index(x) for x in labels])
    aside = np.zeros(len(texts), dtype=bool)
    for i in range(len(languages)):
        aside[np.flatnonzero(target == i)[1::5]] = True
    members = [np.flatnonzero((target == i) & ~aside) for i in range(len(languages))]
    embeddings = random.normal(0, 0.1, (buckets, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(languages)), dtype=np.float32), np.zeros(len(languages), dtype=np.float32)
    for step in range(snippets):
        label = step % len(languages)
        text = texts[random.choice(members[label])]
        length = int(random.integers(10, 300))
        start = int(random.integers(0, max(1, len(text) - length)))
        runs = next(subwords(text[start:start + length], buckets), None)
        if runs is None:
            continue
        mean = embeddings[runs].mean(axis=0)
        logits = mean @ weights + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[label] -= 1
        pace = rate * (1 - step / snippets)
        np.subtract.at(embeddings, runs, pace * (weights @ wrong) / len(runs))
        weights -= pace * 0.1 * np.outer(mean, wrong)
        bias -= pace * 0.01 * wrong
    frequencies = run_frequencies([t for t, a in zip(texts, aside) if not a], target[~aside], len(languages), buckets)
    tables = np.concatenate([(embeddings @ weights).astype(np.float32), frequencies], axis=1)
    model = LanguageModel(languages, tables, bias, np.full(len(languages), -np.inf))
    checks = [(found, target[i]) for i in np.flatnonzero(aside) if (found := model.measure(texts[i])) is not None]
    if not checks:
        return model
    logs = np.array([np.log(odds + 1e-300) for (odds, _), _ in checks])
    truth = np.array([t for _, t in checks], dtype=np.int64)

    def scaled(scale: float) -> np.ndarray:
        odds = np.exp(scale * (logs - logs.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    scale = min(np.geomspace(0.25, 16, 25), key=lambda s: -np.log(scaled(s)[np.arange(len(truth)), truth] + 1e-9).sum())
    found = scaled(scale)
    order = np.argsort(-found.max(axis=1), kind="stable")
    mistakes = np.cumsum(found.argmax(axis=1)[order] != truth[order]) / np.arange(1, len(order) + 1)
    last = int(np.flatnonzero(mistakes <= max(error, mistakes.min()))[-1])
    scores = np.append(found.max(axis=1)[order], 1 / len(languages))
    familiar = least_familiar(np.array([familiarity for (_, familiarity), _ in checks]), truth, error)
    return LanguageModel(languages, tables, bias, familiar, float(scale), float(scores[last:last + 2].mean()))


def _fitted(docs: DataFrame, per_language: int) -> Broadcast:
    sample = labelled_sample(docs, "lang", per_language)
    return docs.sparkSession.sparkContext.broadcast(fit_languages([r.text for r in sample], [r.label for r in sample]))


def identify_languages(docs: DataFrame, fitting: DataFrame, per_language: int = 1_000) -> DataFrame:
    """Predict the language of every document (``doc_id, text``) from its whole text.

    The model is fitted on about ``per_language`` documents of each language of
    ``fitting`` (``doc_id, text, lang``).  Returns ``doc_id, lang_pred, score``
    (0 to 1) and ``accepted``.  A text in a language without labels gets the
    nearest one and is not accepted; one of a few words may pass.  A null text, or
    one without a letter, is ``und`` with score 0 and not accepted.  Without any labelled text all are ``und`` and
    accepted, as nothing speaks against them.  Other columns are ignored.
    """
    fitted = _fitted(fitting, per_language)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            found = [fitted.value.judge(text.as_py()) for text in batch["text"]]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, per_language: int = 1_000) -> DataFrame:
    """The documents whose language is accepted, with all their columns; fitted on their own labels."""
    fitted = _fitted(docs, per_language)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            yield batch.filter(pa.array([fitted.value.judge(text.as_py())[2] for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(work, docs.schema)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from three of four parts of the labelled documents."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    found = identify_languages(docs, docs.where(~in_fold(4, 2)))
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "accepted")
