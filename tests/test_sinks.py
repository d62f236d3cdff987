"""Sinks and jobs: day-partition replace, CSV export, JDBC, reruns and resume."""

import glob

from pyspark.sql import functions as F

from logmart.plans import incremental, jobs
from logmart.plans.layers import FACT_COLUMNS, Warehouse
from logmart.sources.tables import export_csv, read_table, rewrite_days, write_days


def test_write_days_replaces_only_present_days(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([("2024", "03", "01", 1), ("2024", "03", "02", 2)], "year string, month string, day string, v int")
    write_days(first, path)
    write_days(spark.createDataFrame([("2024", "03", "02", 9)], first.schema), path)
    got = sorted((r.day, r.v) for r in read_table(spark, path, first.schema).collect())
    assert got == [("01", 1), ("02", 9)]


def test_star_fact_csv_and_rerun(spark, small, scratch):
    wh = Warehouse(spark, small, f"{scratch}/w")
    fact = jobs.star_fact(wh)
    files = glob.glob(f"{scratch}/w/fact_csv/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as handle:
        assert handle.readline().strip().split(",") == FACT_COLUMNS
    assert fact.count() == wh.clean().count()
    first_rows = sorted(fact.collect())
    again = jobs.star_fact(Warehouse(spark, small, f"{scratch}/w"))
    assert sorted(again.collect()) == first_rows


def test_one_csv_file_is_written_by_many_tasks(spark, scratch):
    rows = spark.range(0, 10_000, numPartitions=7).selectExpr("id", "concat('a \"quoted\", text ', id) AS text", "if(id % 3 = 0, null, 'ä') AS note")
    context = spark.sparkContext
    for _ in range(2):  # the second export replaces the first
        context.setJobGroup("export", "one file")
        export_csv(rows, f"{scratch}/csv")
        context.setJobGroup("other", "checks")
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("export") for s in tracker.getJobInfo(job).stageIds]
    assert sum(s.numTasks == 7 for s in stages) == 4  # parts, then their places in the file; twice
    (file,) = glob.glob(f"{scratch}/csv/*.csv")
    with open(file, encoding="utf-8") as handle:
        assert handle.readline() == "id,text,note\n"
    assert glob.glob(f"{scratch}/csv-*") == []
    assert sorted(spark.read.csv(f"{scratch}/csv", header=True, schema=rows.schema, escape="\\").collect()) == sorted(rows.collect())


def test_jobs_return_only_their_own_days(spark, small, scratch):
    folder = f"{scratch}/w"
    jobs.enrich(Warehouse(spark, small, folder))
    jobs.store_fact(Warehouse(spark, small, folder))
    all_days = read_table(spark, f"{folder}/fact").select("year", "month", "day").distinct().count()
    landed = Warehouse(spark, small).landed()
    first_file = landed.agg(F.min("file_name")).first()[0]
    fewer = Warehouse(spark, small, folder, landed=landed.where(F.col("file_name") == first_file))
    detail, fact = jobs.enrich(fewer), jobs.star_fact(fewer)
    assert detail.select("file_name").distinct().count() == 1
    assert fact.count() == jobs.clean(fewer).count() > 0
    assert read_table(spark, f"{folder}/fact").select("year", "month", "day").distinct().count() == all_days


def test_resume_loads_each_position_once(spark, small, scratch):
    loader = incremental.IncrementalFact(spark, small, f"{scratch}/inc")
    total = loader.pending_batches().count()
    step = max(1, total // 3)
    loader.run(step, max_steps=1)
    first_commit = loader.last_committed()
    incremental.IncrementalFact(spark, small, f"{scratch}/inc").run(step)
    assert loader.last_committed() > first_commit
    got = loader.fact().drop("time_id")
    full = Warehouse(spark, small).fact().select(*FACT_COLUMNS).drop("time_id")
    assert sorted(got.collect()) == sorted(full.collect())
    hours = loader.time_dimension()
    assert hours.count() == hours.select("year", "month", "day", "hour").distinct().count()
    assert hours.select("id").distinct().count() == hours.count()


def test_days_are_written_where_their_rows_are(spark, scratch):
    path = f"{scratch}/days"
    rows = spark.range(0, 400, 1, 4).selectExpr("'2024' AS year", "'03' AS month", "lpad(id % 2 + 1, 2, '0') AS day", "id")
    write_days(rows, path)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.min("id").alias("low"), F.max("id").alias("high")).collect()
    assert len(files) == 8 and all(r.low // 100 == r.high // 100 for r in files)


def test_a_table_is_rewritten_from_itself_without_a_copy(spark, scratch):
    rows = spark.createDataFrame([("2024", "03", day, n) for day, n in (("01", 1), ("01", 2), ("02", 3), ("03", 4))], "year string, month string, day string, n int")
    write_days(rows, f"{scratch}/t/days")
    stored = read_table(spark, f"{scratch}/t/days", rows.schema)
    rewrite_days(stored.where("n = 2"), f"{scratch}/t/days", rows.where("day < '03'"))
    assert sorted(r.n for r in read_table(spark, f"{scratch}/t/days", rows.schema).collect()) == [2, 4]
