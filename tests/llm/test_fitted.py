"""Fitted operators: gradients, held-out accuracy and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmart.llm.language import fit_languages, identify_languages, keep_identified
from logmart.llm.quality import score_quality
from logmart.llm.recurrent import RecurrentScorer, windows
from logmart.llm.samples import labelled_sample, labelled_texts
from logmart.llm.toxicity import score_toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ei", "ber"], "cc": ["ção", "que", "os", "ara"]}


def words(random, parts, count):
    return " ".join("".join(random.choice(parts, int(random.integers(1, 4)))) for _ in range(count))


def test_language_accuracy_and_rejection(spark):
    random = np.random.default_rng(1)
    rows = [(i, words(random, SYLLABLES[lang], 30), lang) for i in range(300) for lang in [list(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, None), (901, "", "aa"), (902, "123 ...", None), (903, "katomi " * 60_000, None)], docs.schema)
    found = {r.doc_id: r for r in identify_languages(docs.where("doc_id >= 200").union(odd), docs.where("doc_id < 200")).collect()}
    assert sum(found[i].lang_pred == rows[i][2] for i in range(200, 300)) >= 98
    assert [(found[i].lang_pred, found[i].accepted) for i in (900, 901, 902, 903)] == [("und", False)] * 3 + [("aa", True)]
    assert keep_identified(docs.union(odd)).where("doc_id >= 900").count() == 1
    assert keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 300
    assert fit_languages([], []).judge("text") == ("und", 0.0, True)


def test_unlearned_language_is_rejected(spark):
    random = np.random.default_rng(2)
    parts = SYLLABLES | {"dd": ["lla", "wy", "gwr", "ddo"]}
    rows = [(i, words(random, parts[lang], 40), None if lang == "dd" else lang) for i in range(800) for lang in [list(parts)[i % 4]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in keep_identified(docs).collect()}
    assert sum(i % 4 == 3 for i in kept) <= 2
    assert sum(i % 4 < 3 for i in kept) >= 594
    found = identify_languages(docs.where("doc_id >= 400"), docs.where("doc_id < 400")).where("accepted").collect()
    assert sum(r.doc_id % 4 == 3 for r in found) <= 1
    assert sum(r.doc_id % 4 < 3 for r in found) >= 291


def test_byte_bound_thins_the_large_class_and_keeps_the_rare_one(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 1_000).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 80 == 0).cast("int").alias("toxic"))
    sample = labelled_sample(labelled_texts(docs, labels, "toxic", 400), "toxic", 400, most_bytes=200_000)
    assert sum(r.label for r in sample) == 50
    assert 100 <= sum(not r.label for r in sample) <= 200


def test_network_gradients_match_differences():
    scorer = RecurrentScorer(width=2, hidden=3, buckets=64)
    random = np.random.default_rng(0)
    scorer.weights = {k: v.astype(np.float64) + random.normal(0, 0.2, v.shape) for k, v in scorer.weights.items()}
    x, mask = random.normal(size=(4, 5, 4)), np.arange(5) < np.array([[5], [3], [1], [4]])
    pull = random.normal(size=4)
    _, kept = scorer.forward(x, mask, keep=True)
    grads, d_x = scorer.backward(pull, kept)
    for name, values in [*scorer.weights.items(), ("x", x)]:
        at = tuple(int(random.integers(0, n)) for n in values.shape)
        old = values[at]
        ends = []
        for step in (1e-2, -1e-2):
            values[at] = old + step
            ends.append(float(pull @ scorer.forward(x, mask)[0]))
        values[at] = old
        assert np.isclose((ends[0] - ends[1]) / 2e-2, (d_x if name == "x" else grads[name])[at], rtol=0.05, atol=2e-3), name


def test_windows_cover_every_word():
    for count in (0, 1, 64, 65, 112, 1_000):
        covered = {i for start in windows(count, 64, 48) for i in range(start, start + 64)}
        assert set(range(count)) <= covered


def test_toxicity_finds_single_words_in_long_texts(spark):
    random = np.random.default_rng(3)
    insults = ["zargle", "blenk"]  # made-up words that stand for insults
    rows = []
    for i in range(900):
        text = words(random, SYLLABLES["aa"], 90).split()
        toxic = i % 3 == 0
        for at in random.integers(0, 90, 3) if toxic else ():
            text[at] = insults[i % 2]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(2_000, None, None), (2_001, "", None), (2_002, "to mi " * 20_000 + "zargle blenk zargle", None)], docs.schema)
    found = {r.doc_id: r.score for r in score_toxicity(docs.where("doc_id >= 600").union(odd), docs.where("doc_id < 600")).collect()}
    right = [(found[i] >= 0.7) == (i % 3 == 0) for i in range(600, 900)]
    assert np.mean(right) > 0.95
    assert found[2_000] == found[2_001] < 0.7 <= found[2_002]
    assert len({r.score for r in score_toxicity(docs, docs.limit(0)).collect()}) == 1


def test_quality_shrinks_sparse_sites(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(1_200):
        site = "bad" if i % 2 else "good"
        good = random.random() < (0.2 if site == "bad" else 0.9)
        text = words(random, SYLLABLES["aa"], 40)
        rows.append((i, text + "." if good else text.upper().replace(" ", "!! "), int(good), site, "p"))
    rows += [(5_000, words(random, SYLLABLES["aa"], 40).upper(), None, "bad", "single"), (5_001, None, 1, None, None), (5_002, " ", 0, "good", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, host string, path string").withColumn("score", F.lit("clash"))
    found = {r.doc_id: r for r in score_quality(docs, docs.select("doc_id", "text", "quality"), "host", "path").collect()}
    assert np.mean([found[i].kept == bool(rows[i][2]) for i in range(1_200)]) > 0.97
    assert found[1].host_prior < 0.4 < 0.7 < found[0].host_prior
    assert found[5_000].path_prior == pytest.approx(found[5_000].host_prior)  # its only document doesn't speak for itself
    assert [(found[i].score, found[i].kept) for i in (5_001, 5_002)] == [(0.0, False)] * 2
    assert score_quality(docs.limit(0), docs.limit(0), "host", "path").count() == 0
