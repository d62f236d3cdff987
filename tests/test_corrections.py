"""Corrections of stored layers: erased visitors and restated sections."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logmart.plans.corrections import DAILY_LAYERS, erase_visitors, restate_sections, store_layers, stored_days
from logmart.plans.layers import Warehouse


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    wh = Warehouse(spark, f"{data_root}/odd", str(tmp_path_factory.mktemp("layers")))
    store_layers(wh)
    return wh


def test_restated_sections_equal_a_rebuild(spark, data_root, stored):
    rules = stored.topic_rules().withColumn("line_no", F.row_number().over(Window.orderBy(F.char_length("prefix"), "line_no")))
    before = stored_days(stored, "clean").where("topic = 'tech'").count()
    moves = restate_sections(stored, rules).collect()
    assert sum(r.hits for r in moves if r.old_topic == "tech") == before - stored_days(stored, "clean").where("topic = 'tech'").count() > 0
    fresh = Warehouse(spark, f"{data_root}/odd")
    fresh.use("topic_rules", rules)
    for layer, plan in (("clean", fresh.clean()), ("fact", fresh.fact())):
        assert rows(stored_days(stored, layer)) == rows(plan.select(*DAILY_LAYERS[layer]))
    assert restate_sections(stored, rules).collect() == []


def test_erased_visitors_are_gone_everywhere(spark, stored):
    layers = {layer: stored_days(stored, layer) for layer in DAILY_LAYERS}
    alone = layers["fact"].groupBy("day").agg(F.count("*").alias("n")).orderBy("n").first()["day"]
    # Everyone who came on the quietest day, so that it loses all its hits.
    visitors = [r.sessionid for r in layers["detail"].where(F.col("day") == alone).select("sessionid").distinct().collect()]
    requests = spark.createDataFrame([(v,) for v in [*visitors, visitors[0], None, "nobody"]], "sessionid string")
    expected = {layer: rows(df.where(~F.col("sessionid").isin(visitors))) for layer, df in layers.items()}
    counts = erase_visitors(stored, requests).collect()
    assert {layer: rows(stored_days(stored, layer)) for layer in DAILY_LAYERS} == expected
    assert any(r.layer == "fact" and r.left_rows == 0 and r.erased_rows > 0 for r in counts)
    left = spark.read.parquet(stored.out("quarantine")).where("line is not null").collect()
    assert left and not any(set(r.line.split()) & set(visitors) for r in left)
    assert all(r.erased_rows == 0 for r in erase_visitors(stored, requests).collect())
