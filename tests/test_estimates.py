"""Approximate reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from logmart.plans import estimates, pageviews, visits
from logmart.plans.layers import Warehouse


def test_daily_visitors_within_five_percent(spark, small):
    exact = {r.date: r.visitors for r in pageviews.daily_unique_visitors(spark, small).collect()}
    est = {r.date: r.visitors_est for r in estimates.approx_daily_unique_visitors(spark, small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_topic_visitors_within_five_percent(spark, small):
    exact = {r.topic: r.visitors for r in pageviews.unique_visitors_by_topic(spark, small).collect()}
    est = {r.topic: r.visitors_est for r in estimates.approx_unique_visitors_by_topic(spark, small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_duration_quantiles_rank_error(spark, small):
    durations = sorted(r.duration_ms for r in visits.visit_metrics(spark, small).collect())
    n = len(durations)
    for row in estimates.approx_visit_duration_quantiles(spark, small).collect():
        ranks = [i + 1 for i, d in enumerate(durations) if d == row.duration_ms]
        assert ranks and min(abs(r - row.quantile * n) for r in ranks) <= max(0.01 * n, 1)


def test_top_paths_counts_and_coverage(spark, small):
    clean = Warehouse(spark, small).clean().where(F.col("path").isNotNull())
    exact = {r.path: r["count"] for r in clean.groupBy("path").count().collect()}
    total = sum(exact.values())
    got = {r.path: r.hits_est for r in estimates.approx_top_paths(spark, small).collect()}
    assert len(got) <= 20
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert all(p in got for p, c in exact.items() if c > twentieth + 0.002 * total)


def test_layers_do_not_depend_on_input_partitioning(spark, small):
    base = Warehouse(spark, small)
    shuffled = Warehouse(spark, small, landed=base.landed().repartition(5).orderBy(F.rand(3)))
    assert sorted(base.clean().drop("time").collect()) == sorted(shuffled.clean().drop("time").collect())
