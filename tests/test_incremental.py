"""A fact load that crashes inside a step loses and repeats nothing."""

import pytest
from pyspark.sql import functions as F

from logmart.plans import jobs
from logmart.plans.incremental import IncrementalFact
from logmart.sources.landing import without_positions


def test_restart_after_a_crash_with_other_boundaries(spark, small, scratch, monkeypatch):
    loader = IncrementalFact(spark, small, f"{scratch}/load")
    batches = [r.batch_id for r in loader.pending_batches().collect()]
    make = spark.createDataFrame

    def crash(rows, schema, *rest):
        if "last_batch" in str(schema):
            raise RuntimeError("stopped before the record")
        return make(rows, schema, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(loader.spark, "createDataFrame", crash)
        with pytest.raises(RuntimeError):
            loader.step(batches[-1])
    assert loader.fact().count() == 0
    for end in (batches[len(batches) // 2], batches[-1]):
        IncrementalFact(spark, small, loader.folder).step(end)
    facts = loader.fact()
    assert facts.drop("time_id").exceptAll(jobs.load_star_fact(spark, small).drop("time_id").select(facts.drop("time_id").columns)).count() == 0
    assert facts.select("file_name", "line_no").distinct().count() == facts.count()
    hours = loader.time_dimension()
    assert hours.count() == hours.select("year", "month", "day", "hour").distinct().count() == hours.select(F.col("id")).distinct().count()


def test_stored_positions_are_never_broadcast(spark, scratch):
    # Ten bytes a row or less on disk, so the table looks small enough to broadcast at any length.
    seen = spark.range(2_000).selectExpr("'f' AS file_name", "id AS line_no")
    seen.write.parquet(f"{scratch}/seen")
    lines = spark.range(1_990, 2_010).selectExpr("'f' AS file_name", "id AS line_no", "'x' AS line")
    left = without_positions(lines, spark.read.parquet(f"{scratch}/seen"))
    assert sorted(r.line_no for r in left.collect()) == list(range(2_000, 2_010))
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
