"""Near-duplicate texts and vectors against brute force, with hot groups and odd rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from logmart.llm import near
from logmart.llm.components import components
from logmart.llm.lattice import nearest_lattice_point, near_duplicate_vectors, shortest_lattice_vectors
from logmart.llm.minhash import NearText, drop_near_duplicates, min_samples, near_duplicates, odd_sketches


def smallest_reachable(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(ids, 2):
        if linked(a, b):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in ids}


def shingles(text, length):
    words = (text or "").lower().split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 400)] + [(400, 399), (900, 800), (900, 800), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 401)}, 800: 800, 900: 800}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_texts_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(1)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):  # one family of copies, changed in up to eight places: many pairs are just below the threshold
        words = list(base)
        for at in random.integers(0, 60, int(random.integers(0, 9))):
            words[at] = f"x{random.integers(0, 5)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"{c}{i}" for i in range(40)) for c in "abcde"] + ["one two", "ONE  Two", "one", "", None, " \n", "naïve Éa b c d e"]
    monkeypatch.setattr(near, "EXACT_ROWS", 40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    sets = [shingles(t, 4) for t in texts]
    expected = smallest_reachable(range(len(texts)), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = near_duplicates(docs, NearText(words=4)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_texts_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, False), (0, True), (1, False), (1, True), (2, False)]
    assert sorted((r.doc_id or 0, r.text or "") for r in drop_near_duplicates(docs).collect()) == [(0, ""), (1, "a b c d e f")]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_delivery_leaves_one_row_of_each_document(spark):
    rows = [(1, "a b c d e f", "x"), (2, "g h i j k l", "x"), (3, None, "y"), (None, "m n o p q r", "y"), (4, "a b c d e f", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = drop_near_duplicates(docs.union(docs).union(docs)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows[:4], key=str)


def test_each_text_of_a_repeated_id_is_compared(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, first), (1, second), (5, first + " x"), (7, second + " y"), (8, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()) == [
        (1, 1, True), (1, 1, True), (5, 1, False), (7, 1, False), (8, 1, False)]
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == [first, second]


def test_odd_sketch_distance_follows_overlap():
    sets = [np.unique(np.random.default_rng(i).integers(0, 2**63, 2_000, dtype=np.uint64)) for i in range(40)]
    pairs = [s for i in range(20) for s in (sets[i], np.unique(np.concatenate([sets[i][:1800], sets[i + 20][:200]])))]
    bits = odd_sketches(min_samples(pairs, 256), 1024)
    apart = np.bitwise_count(bits[::2] ^ bits[1::2]).sum(axis=1)
    assert apart.max() <= NearText().most_bits_apart()
    assert np.bitwise_count(bits[0] ^ bits[2]).sum() > 300


def test_lattice_points():
    around = shortest_lattice_vectors()
    assert len(around) == 240 and np.allclose((around ** 2).sum(axis=1), 2)
    shifted = around + np.random.default_rng(0).normal(0, 0.1, around.shape)
    assert np.array_equal(nearest_lattice_point(shifted), around)


def test_vectors_match_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 32))
    vectors = [(centres[i % 12] + random.normal(0, 0.12, 32)).astype(np.float32).tolist() for i in range(200)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 1.0], [2.0, 2.0]]
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]

    def linked(a, b):
        if not (usable[a] and usable[b]) or len(vectors[a]) != len(vectors[b]):
            return False
        x, y = np.array(vectors[a]), np.array(vectors[b])
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95

    ids = range(len(vectors))
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.component_id for r in found} == smallest_reachable(ids, linked)
    assert {r.vec_id: r.n_links for r in found} == {a: sum(linked(a, b) for b in ids if a != b) for a in ids}
