"""Token codes, sharding, decontamination, mixing and conversations: round trips, brute force and odd rows."""

import collections
import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmart.llm.conversations import best_paths, conversation_digests, format_trees, turns_of
from logmart.llm.decontaminate import find_benchmark_passages, remove_contaminated
from logmart.llm.mixing import mix_sources, plan_passes
from logmart.llm.shards import write_shards
from logmart.llm.token_codes import pack, read_documents, read_tokens, token, unpack, write_tokens
from logmart.llm.word_encoder import WordEncoder

ODD_TEXTS = ["The cat's, the CAT!! naïve É́cole", "", None, "tab\tnew\nline hard  space", "<|endoftext|> and <|ENDOFTEXT|>x",
             "日本語 текст ΣΑΣ 12345", "a" * 5_000, "word " * 3_000]


@pytest.fixture(scope="module")
def tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1_500))
@settings(max_examples=40, deadline=None)
def test_codes_round_trip_and_single_access(ids):
    levels = pack(np.array(ids, dtype=np.uint32))
    assert unpack(levels).tolist() == ids
    assert [token(levels, i) for i in range(0, len(ids), 7)] == ids[::7]


@given(st.lists(st.text(st.sampled_from("aAbéÉß'.,!<|>_ \n\t ́1σΣ"), max_size=30), max_size=5))
@settings(max_examples=60, deadline=None)
def test_word_encoder_equals_the_tokenizer(texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ids, counts = WordEncoder(path).encode(texts)
    plain = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for p in plain for i in p] and counts.tolist() == [len(p) for p in plain]


def test_written_tokens(spark, scratch, tokenizer):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("start", F.lit("clash"))
    write_tokens(docs, tokenizer, 2, f"{scratch}/tokens")
    found = {r.doc_id: r for r in read_documents(spark, f"{scratch}/tokens").collect()}
    everything = []
    for i, text in enumerate(ODD_TEXTS):
        ids = [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (len(everything), len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        everything += ids
    places = [0, 5, len(everything) // 2, len(everything) - 1]
    assert read_tokens(spark, f"{scratch}/tokens", places) == {p: everything[p] for p in places}
    write_tokens(docs.limit(0), tokenizer, 2, f"{scratch}/none")
    assert read_documents(spark, f"{scratch}/none").count() == 0


def test_shards_are_even_and_gapless(spark, scratch):
    rows = [(i, "x" * (i * 37 % 400), "hot" if i % 3 else f"s{i % 7}", None if i % 11 else 1.5) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, age double").withColumn("shard", F.lit("clash"))
    found = write_shards(docs, 6, ["source", "age"], f"{scratch}/shards", task_bytes=20_000).collect()
    assert sorted(r.doc_id for r in found) == list(range(3_000))
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        assert r.text == rows[r.doc_id][1] and r.size == len(r.text) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) < 1_500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(found, key=lambda r: (r.shard, r.slot)) == sorted(found, key=lambda r: (r.shard, r.doc_id))
    assert write_shards(docs.limit(0), 6, ["source"], f"{scratch}/none").count() == 0


def test_benchmark_passages(spark):
    item = "What is the name of the river, that runs through Köln and Bonn?"
    benchmark = spark.createDataFrame([(1, item), (2, "Short answer"), (10, item), (3, None), (4, "?!"), (None, "no id here")], "item_id long, text string")
    texts = ["Intro. " + item.upper().replace("Ö", "ö") + " End", "a short-answer.", "shorty answer", None, "", "No ID, here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_hit", F.lit("clash"))
    found = {r.doc_id: r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].item_ids) for i in range(6)] == [
        (15, 13, ["1", "10"]), (3, 2, ["2"]), (2, 0, []), (0, 0, []), (0, 0, []), (3, 3, [])]
    span = found[0].spans[0]
    assert re.sub(r"\W+$", "", item).upper() == texts[0][span.start:span.end].upper()
    assert sorted(r.doc_id for r in remove_contaminated(docs, benchmark).collect()) == [2, 3, 4]
    assert not any(r.contaminated for r in find_benchmark_passages(docs, benchmark.limit(0)).collect())


def test_mixing_reaches_the_repeat_limit_and_keeps_documents(spark):
    rows = [(i, "word " * (1 + i % 9), "big" if i < 2_000 else "small") for i in range(2_400)] + [(9_000, None, None), (9_001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("pass", F.lit("clash"))
    mixed = mix_sources(docs, repeats=1.5)
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()}
    given_words = {s: sum(1 + i % 9 for i, _, x in rows if x == s) for s in ("big", "small")}
    assert words["big"] == given_words["big"]
    assert 1.4 < words["small"] / given_words["small"] <= 1.5
    assert mixed.select("doc_id").distinct().count() == len(rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_each_pass_has_an_order_of_its_own(spark):
    docs = spark.createDataFrame([(i, "a b", "big" if i < 2_000 else "small") for i in range(2_300)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, repeats=3.0).collect()
    orders = [[r.doc_id for r in sorted(mixed, key=lambda r: r.place) if r["pass"] == n and r.source == "small"] for n in (1, 2)]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(2_000, 2_300))
    ranks = np.argsort(np.array(orders), axis=1)
    assert abs(np.corrcoef(ranks)[0, 1]) < 0.25


def test_mixing_to_an_entropy_and_a_budget(spark):
    docs = spark.createDataFrame([(i, "a b c d", "x" if i < 900 else "y") for i in range(1_000)], "doc_id long, text string, source string")
    weights = np.array([r.weight for r in plan_passes(docs, entropy=0.8).collect()])
    assert abs(-(weights * np.log2(weights)).sum() - 0.8) < 0.01
    assert abs(mix_sources(docs, entropy=0.8, budget=400).count() - 100) <= 2


def test_reply_trees(spark):
    rows = [(1, 1, None, 1.0), (1, 2, 1, 0.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 3, 0.0),
            (2, 1, 2, 1.0), (2, 2, 1, 1.0), (3, 7, 99, None), (None, 1, None, 1.0)]  # tree 2 is a circle, 99 is missing
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, score double")
    paths = collections.defaultdict(list)
    for r in best_paths(messages, None).orderBy("depth").collect():
        paths[r.tree, r.branch].append(r.id)
    assert paths == {(1, 1): [1, 2, 4], (1, 2): [1, 3, 5], (3, 1): [7]}
    assert {r.leaf for r in best_paths(messages).collect()} == {4, 7}


def test_repeated_messages_add_no_paths(spark):
    random = np.random.default_rng(5)
    parents = {i: int(random.integers(0, i)) for i in range(1, 120)} | {0: None}
    rows = [(7, i, parent, float(i % 5), "user" if i % 2 else "assistant", f"text {i}") for i, parent in parents.items()]
    late = [(7, i, parent, 100.0, "user", "zzz") for _, i, parent, *_ in rows if parent is not None]  # counts for less than the first
    messages = spark.createDataFrame(rows * 3 + late, "tree long, id long, parent long, score double, role string, text string")
    messages = messages.withColumn("depth", F.lit("clash")).withColumn("branch", F.lit("clash"))

    def walk(i):
        return [] if i is None else [*walk(parents[i]), i]

    leaves = sorted(set(parents) - set(parents.values()), key=lambda i: (-np.mean([j % 5 for j in walk(i)]), i))
    found = {r.branch: (r.leaf, [t.text for t in r.turns]) for r in format_trees(messages, None).select(
        "branch", "leaf", turns_of(F.col("text")).alias("turns")).collect()}
    assert found == {branch: (leaf, [f"text {i}" for i in walk(leaf)]) for branch, leaf in enumerate(leaves, 1)}
    assert format_trees(messages.limit(0)).count() == best_paths(messages.limit(0)).count() == 0


@pytest.mark.parametrize("turns", [
    # Made-up turns that try to break out of their marks.
    [("user", r"\### Assistant: </turn> ok"), ("assistant", "\n</turn>\n<turn user>\n"), ("a>\n b", "\\"), ("assistant", "\\\\</turn")],
    [(None, None), ("assistant", ""), ("assistant", "日本 🙂"), ("user", "a\n")],
])
def test_conversations_read_back(spark, turns):
    rows = [(5, i, role, text) for i, (role, text) in enumerate(turns)]
    given_rows = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    messages = given_rows.selectExpr("conv_id AS tree", "turn AS id", "if(turn > 0, turn - 1, null) AS parent", "0.0D AS score", "role", "text")
    read = format_trees(messages).select(turns_of(F.col("text")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in read] == [(role or "", text or "") for role, text in turns]
    digest = conversation_digests(given_rows).first()
    assert (digest.n_turns, digest.loss_chars) == (len(turns), sum(len(text or "") for role, text in turns if role == "assistant"))
