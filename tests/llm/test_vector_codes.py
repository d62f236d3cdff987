"""Vector codes against a plain Lloyd iteration that compares every point with every entry."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from logmart.llm import vector_codes
from logmart.llm.cover_tree import grow, nearest_runs
from logmart.llm.vector_codes import compress_vectors


def plain_codes(rows, parts, entries, rounds, factor):
    kept = sorted((r[0], [math.floor(x * factor) for x in r[1]], r[2]) for r in rows)
    width = len(kept[0][1]) // parts
    cut = [[k[1][p * width:(p + 1) * width] for p in range(parts)] for k in kept]
    books = [[cut[i][p] for i in range(min(entries, len(kept)))] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for row in cut:
                groups.setdefault(nearest(row[p], books[p])[1], []).append(row[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for k, e in zip(kept, errors):
        by_label[k[2]] = by_label.get(k[2], 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((k[0], "".join(f"{i:02x}" for _, i in f), e, by_label[k[2]], digest) for k, f, e in zip(kept, found, errors))


def test_tree_assigns_like_single_comparisons():
    random = np.random.default_rng(1)
    middles = random.integers(-3_000, 3_000, (16, 8))
    points = middles[random.integers(0, 16, 2_000)] + random.integers(-40, 40, (2_000, 8))
    points[:500] = points[0]
    order, levels = grow(points)
    assert sorted(order) == list(range(2_000))
    for upper, lower in zip(levels, levels[1:]):
        assert set(upper.starts) <= set(lower.starts)
    starts, found, single = nearest_runs(points[order], levels, middles)
    found = np.repeat(found, np.diff(np.append(starts, 2_000)))
    assert np.array_equal(found, ((points[order][:, None] - middles) ** 2).sum(axis=2).argmin(axis=1))
    assert single < 200  # most points went with their whole ball


def test_codes_match_plain_iteration(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 64)
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=16).round(1).tolist(), [None, 1, 2][i % 3]) for i in range(300)]  # rounded, so that distances tie
    rows += [(300 + i, rows[7][1], 2) for i in range(200)] + [(7, rows[8][1], 1), (600, [1e30] * 16, 5)]
    odd = [(-1, None, 1), (-2, [None] + [1.0] * 15, 1), (-3, [float("nan")] * 16, 1), (-4, [float("inf")] * 16, None), (-5, [], 1), (-6, [1.0] * 3, 1), (900, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5).withColumn("code", F.lit("clash"))
    held = [(i, [min(x, 2 ** 26 / 4096) for x in v], label) for i, v, label in rows]
    assert sorted(map(tuple, compress_vectors(table, rounds=3).collect())) == plain_codes(held, 8, 16, 3, 4096)


def test_few_or_no_vectors(spark):
    rows = [(5, [0.5, -0.25], None), (5, [0.5, -0.25], None), (None, [1.0, 1.0], 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = compress_vectors(table, parts=2, entries=4, factor=4).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found) == [(0, "0202", 0), (5, "0000", 0), (5, "0000", 0)]
    assert compress_vectors(table.limit(0)).collect() == []
