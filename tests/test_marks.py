"""Rows found by a long list of keys."""

from logmart.operators.marks import with_keys, without_keys


def test_listed_rows_are_found_exactly(spark):
    rows = spark.createDataFrame([(f"v{i % 50}" if i % 7 else None, i) for i in range(400)], "k string, n int")
    keys = spark.createDataFrame([(f"v{i}",) for i in (3, 3, 8, 77)] + [(None,)], "k string")
    expected = {i for i in range(400) if i % 7 and i % 50 in (3, 8)}
    for bits in (1 << 26, 16):  # with 16 bits most rows are marked by chance
        assert sorted(r.n for r in with_keys(rows, keys, ["k"], bits).collect()) == sorted(expected)
        assert sorted(r.n for r in without_keys(rows, keys, ["k"], bits).collect()) == sorted(set(range(400)) - expected)
