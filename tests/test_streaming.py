"""Streaming jobs equal the batch layers, across a stop and a restart."""

from pyspark.sql import functions as F

from logmart.plans.layers import PARSED_COLUMNS, Warehouse
from logmart.sources.landing import read_landed
from logmart.streaming.pipeline import StreamJobs


def land_in_two(spark, small, landing):
    landed = read_landed(spark, f"{small}/access_log.parquet")
    middle = landed.approxQuantile("batch_id", [0.5], 0.0)[0]
    return (
        lambda: landed.where(F.col("batch_id") <= middle).coalesce(1).write.mode("append").parquet(landing),
        lambda: landed.where(F.col("batch_id") > middle).coalesce(1).write.mode("append").parquet(landing),
    )


def test_stream_ingest_and_visits_resume(spark, small, scratch):
    first, second = land_in_two(spark, small, f"{scratch}/landing")
    first()
    StreamJobs(spark, f"{scratch}/landing", small, f"{scratch}/out").ingest()
    StreamJobs(spark, f"{scratch}/landing", small, f"{scratch}/out").visits()
    second()
    jobs = StreamJobs(spark, f"{scratch}/landing", small, f"{scratch}/out")
    jobs.ingest()
    jobs.visits()
    batch = Warehouse(spark, small)
    assert sorted(jobs.parsed().collect()) == sorted(batch.parsed().select(*PARSED_COLUMNS).collect())
    assert sorted(jobs.visit_result().collect()) == sorted(batch.visits().collect())


def test_first_copy_counts_within_and_across_micro_batches(spark, small, scratch):
    # Made-up lines of one position each: a null or later copy never replaces the first.
    line = '1.1.1.1 v{} [2024-03-0{} 10:00:00] "GET /a HTTP/1.1" 200 5 "-" "agent"'
    name = "access-2024030110.log"
    rows = []
    for i in range(300):
        first = None if i % 3 == 0 else line.format(i, 1)
        rows += [(1, name, i, 1, first), (1 + i % 2, name, i, 2, line.format("late", 2)), (3, name, i, 1, line.format("later", 3))]
    rows.append((3, name, 999, 1, line.format("new", 3)))
    landed = spark.createDataFrame(rows, "batch_id long, file_name string, line_no long, at long, line string").select(
        "batch_id", "file_name", "line_no", F.timestamp_seconds("at").alias("received_at"), "line")
    for batches in ([2, 1], [3]):
        landed.where(F.col("batch_id").isin(batches)).repartition(4).write.mode("append").parquet(f"{scratch}/landing")
        jobs = StreamJobs(spark, f"{scratch}/landing", small, f"{scratch}/out")
        jobs.ingest()
        jobs.detail_upsert()
    kept = {i: f"v{i}" for i in range(300) if i % 3} | {999: "vnew"}
    assert {r.line_no: r.sessionid for r in jobs.parsed().collect()} == kept
    assert {r.line_no: r.sessionid for r in jobs.detail().collect()} == kept
    assert jobs.parsed().count() == jobs.detail().count() == len(kept)
    assert sorted(r.line_no for r in jobs.quarantine().collect()) == list(range(0, 300, 3))


def test_stream_hourly_counts(spark, small, scratch):
    first, second = land_in_two(spark, small, f"{scratch}/landing")
    first()
    StreamJobs(spark, f"{scratch}/landing", small, f"{scratch}/out").hourly_views()
    second()
    jobs = StreamJobs(spark, f"{scratch}/landing", small, f"{scratch}/out")
    jobs.hourly_views()
    expected = Warehouse(spark, small).clean().groupBy(F.date_trunc("hour", "time").alias("window_start")).count()
    assert sorted(map(tuple, jobs.hourly_result().collect())) == sorted(map(tuple, expected.collect()))
    # Lines that parsed are not stored a second time as text.
    stored = spark.read.parquet(f"{scratch}/out/hourly_views/lines")
    assert stored.where("layout_ok and time is not null and line is not null").count() == 0
