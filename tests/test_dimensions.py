"""Label and time dimensions against brute force, and the upsert of new labels."""

from pyspark.sql import functions as F

from logmart.operators.dimensions import dense_number, extend_labels, numbered_labels, validate_dimensions
from logmart.plans.layers import Warehouse


def test_numbered_labels_match_sorted_order(spark, small):
    clean = Warehouse(spark, small).clean()
    got = {(r.dimension, r.label): r.id for r in numbered_labels(clean).collect()}
    for dimension, column in (("topic", "topic"), ("device", "device"), ("location", "district")):
        values = sorted({r[0] for r in clean.select(column).distinct().collect()})
        assert {v: got[(dimension, v)] for v in values} == {v: i + 1 for i, v in enumerate(values)}


def test_dense_number_spans_partitions(spark):
    df = spark.createDataFrame([("a", f"v{i:04d}") for i in range(500)] + [("b", "x"), ("b", "y")],
                               "g string, v string").repartition(7)
    got = {(r.g, r.v): r.n for r in dense_number(df, ["g"], "v", "n").collect()}
    assert got[("a", "v0000")] == 1 and got[("a", "v0499")] == 500
    assert sorted(n for (g, _), n in got.items() if g == "a") == list(range(1, 501))
    assert (got[("b", "x")], got[("b", "y")]) == (1, 2)


def test_extend_keeps_ids_and_is_idempotent(spark, small):
    wh = Warehouse(spark, small)
    entries = wh.dimension_entries()
    merged = extend_labels(entries, wh.clean()).cache()
    old = {(r.dimension, r.label): r.id for r in entries.where(F.col("dimension") != "source").collect()}
    rows = merged.collect()
    assert all(r.id == old[(r.dimension, r.label)] for r in rows if not r.is_new)
    for dimension in ("topic", "device", "location"):
        top = max(i for (d, _), i in old.items() if d == dimension)
        new = sorted((r.label, r.id) for r in rows if r.dimension == dimension and r.is_new)
        assert [i for _, i in new] == list(range(top + 1, top + 1 + len(new)))
    again = extend_labels(merged.select("dimension", "id", "label"), wh.clean())
    assert again.where("is_new").count() == 0
    assert again.count() == merged.count()


def test_conflicting_dimension_fails(spark):
    bad = spark.createDataFrame([("topic", 1, "a"), ("topic", 1, "b")], "dimension string, id int, label string")
    try:
        validate_dimensions(bad)
    except ValueError as error:
        assert "topic" in str(error)
    else:
        raise AssertionError("conflict not detected")
