"""Physical plans: lookups never shuffle hits or loop over pairs; reports stay JVM-side."""

import re
from logmart.operators.visits import sessionize, with_slices
from logmart.plans.layers import Warehouse
from logmart.sources.tables import save_bucketed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_layer_plan(spark, small):
    plan = plan_text(Warehouse(spark, small).clean())
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def shuffled_without_aggregation(df):
    """Shuffles whose input holds rows as they were read, not sums of them."""
    lines = plan_text(df).split("\n")
    depths = [len(re.match(r"[\s:|+-]*", line).group()) for line in lines]
    found = 0
    for at, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = at + 1
            while below < len(lines) and depths[below] > depths[at]:
                below += 1
            found += not any("Aggregate" in x for x in lines[at + 1:below])
    return found


def test_visits_of_a_bucketed_table_shuffle_no_hits(spark, small, scratch):
    hits = with_slices(Warehouse(spark, small).clean().select("sessionid", "time"))
    keys = ["sessionid", "_slice"]
    table = save_bucketed(hits, "log_test.hits_by_visitor", scratch, keys, [*keys, "_t"], 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert shuffled_without_aggregation(sessionize(table)) == 0
        assert shuffled_without_aggregation(sessionize(spark.read.parquet(f"{scratch}/log_test/hits_by_visitor"))) > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
