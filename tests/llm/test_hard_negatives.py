"""Hard negatives against a full comparison of every anchor with every row."""

import math

import numpy as np
from pyspark.sql import functions as F

from logmart.llm import hard_negatives
from logmart.llm.hard_negatives import HIGHEST, LOWEST, Mining, SortedLists, mine_hard_negatives


def plain_negatives(rows, every, factor=256):
    rows = [(i, label, [math.floor(x * factor) for x in v]) for i, label, v in rows]
    found = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in rows if len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] and s[1] != i][:5]:
            inside = [(n, j) for n, j, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(inside, 1)]
    return sorted(found)


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 600)
    random = np.random.default_rng(1)
    centres = random.normal(size=(4, 6))
    rows = []
    for i in range(400):  # one label holds half of all rows; rounded numbers make scores tie
        vector = centres[i % 4] * random.uniform(0.3, 1.2) + random.normal(0, 0.2, 6)
        rows.append((i, 0 if i % 2 else int(random.integers(0, 4)), (vector.round(1) if i % 3 else vector).tolist()))
    rows += [(1_000, 1, [0.0] * 6), (1_001, 1, [0.0] * 6), (1_010, 7, rows[0][2]), (1_020, 1, [1.0, 2.0]), (1_021, 1, [1.0, 2.0]), (1_022, 2, [0.5, 1.4])]
    odd = [(2_000, None, [1.0] * 6), (2_010, 1, None), (2_020, 1, []), (2_030, 1, [None] * 6), (2_040, 0, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd + rows[:50], "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("clash"))
    found = sorted(map(tuple, mine_hard_negatives(table, Mining(anchor_every=10)).collect()))
    assert found == plain_negatives(rows, 10)
    assert len(found) > 200
    assert mine_hard_negatives(table.limit(0)).count() == 0


def test_search_stops_early_and_loses_nothing():
    random = np.random.default_rng(2)
    vectors = random.integers(-50, 50, (5_000, 3))
    vectors[77] = [900, -900, 0]
    lists = SortedLists(vectors, np.arange(5_000))
    (places, scores), = lists.best(np.array([5, -3, 1]), np.ones(5_000, dtype=bool), [(LOWEST, HIGHEST)], 1)
    assert places.tolist() == [77] and scores.tolist() == [7_200]
    assert lists.scored < 100
