"""Sessionization against a brute-force scan, including slice boundaries."""

import datetime
import random

import pytest

from logmart.operators.visits import consecutive_pairs, drop_last_visit, sessionize, visit_metrics

BASE = datetime.datetime(2024, 3, 1, 10, 0, 0)


def hits_frame(spark, rows):
    return spark.createDataFrame(
        [(f"f{i}", i, s, t, topic) for i, (s, t, topic) in enumerate(rows)],
        "file_name string, line_no long, sessionid string, time timestamp, topic string")


def brute_force(rows, gap_ms=1_860_000):
    by_visitor = {}
    for i, (s, t, _) in enumerate(rows):
        by_visitor.setdefault(s, []).append((t, i))
    visit_of = {}
    for s, items in by_visitor.items():
        items.sort()
        visit, prev = 0, None
        for t, i in items:
            if prev is None or (t - prev).total_seconds() * 1000 >= gap_ms:
                visit += 1
            visit_of[i] = visit
            prev = t
    return visit_of


@pytest.mark.parametrize("slice_ms", [3_600_000, 600_000, 86_400_000])
def test_sessionize_matches_scan(spark, slice_ms):
    rng = random.Random(5)
    rows = []
    for visitor in ["a", "b", "-", "hot"]:
        t = BASE
        for _ in range(60 if visitor != "hot" else 400):
            t += datetime.timedelta(seconds=rng.choice([0, 5, 60, 1859, 1860, 1861, 3600, 7200, 86_400]))
            rows.append((visitor, t, rng.choice(["x", "y", None])))
    df = hits_frame(spark, rows)
    got = {r.line_no: r.visit_no for r in sessionize(df, slice_ms=slice_ms).collect()}
    assert got == brute_force(rows)


def test_visit_edge_cases(spark):
    def visits(times):
        rows = [("v", BASE.replace(hour=h, minute=m, second=s) + datetime.timedelta(days=d), None)
                for d, h, m, s in times]
        out = visit_metrics(sessionize(hits_frame(spark, rows))).orderBy("visit_no").collect()
        return [(r.step_length, r.time_length) for r in out]

    assert visits([(0, 10, 0, 0)]) == [(1, "0m0s")]
    assert visits([(0, 10, 0, 0), (0, 10, 30, 59)]) == [(2, "30m59s")]
    assert visits([(0, 10, 0, 0), (0, 10, 31, 0)]) == [(1, "0m0s"), (1, "0m0s")]
    assert visits([(0, 10, 0, 0), (0, 10, 10, 5), (0, 11, 0, 0), (0, 11, 5, 0), (0, 13, 20, 0)]) == [
        (2, "10m5s"), (2, "5m0s"), (1, "0m0s")]
    assert visits([(0, 10, 0, 0), (0, 10, 0, 0), (0, 10, 25, 0), (0, 10, 50, 0), (0, 11, 15, 0)]) == [(5, "75m0s")]
    assert visits([(0, 23, 50, 0), (1, 0, 10, 0)]) == [(2, "20m0s")]


def test_drop_last_visit(spark):
    rows = [("a", BASE, None), ("a", BASE + datetime.timedelta(hours=2), None), ("b", BASE, None)]
    kept = drop_last_visit(visit_metrics(sessionize(hits_frame(spark, rows)))).collect()
    assert sorted((r.sessionid, r.visit_no) for r in kept) == [("a", 1), ("b", 1)]


def test_consecutive_pairs_cross_slices(spark):
    rng = random.Random(9)
    rows, t = [], BASE
    for _ in range(300):
        t += datetime.timedelta(seconds=rng.choice([0, 30, 600, 1900]))
        rows.append(("v", t, rng.choice(["x", "y", None])))
    df = sessionize(hits_frame(spark, rows), slice_ms=900_000)
    pairs = consecutive_pairs(df, "topic", ["file_name", "line_no"]).collect()
    visit_of = brute_force(rows)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], f"f{i}", i))
    expected = [(rows[a][2], rows[b][2]) for a, b in zip(order, order[1:]) if visit_of[a] == visit_of[b]]
    assert sorted(map(tuple, pairs), key=repr) == sorted(expected, key=repr)


def test_busy_visitor_spreads_over_narrow_slices(spark):
    rng = random.Random(13)
    rows, t = [], BASE
    for _ in range(500):
        t += datetime.timedelta(seconds=rng.choice([0, 20, 45, 1860, 4000]))
        rows.append(("hot", t, None))
    rows += [("cold", BASE + datetime.timedelta(minutes=40 * i), None) for i in range(5)]
    out = sessionize(hits_frame(spark, rows), slice_ms=120_000)
    got = {r.line_no: r.visit_no for r in out.collect()}
    assert got == brute_force(rows)
    assert out.where("sessionid = 'hot'").select("_slice").distinct().count() > 24


def test_section_associations_match_counted_sets(spark, small):
    from itertools import combinations

    from logmart.plans import visits as plans
    from logmart.plans.layers import Warehouse

    baskets = {}
    for r in Warehouse(spark, small).sessionized().select("sessionid", "visit_no", "topic", "topic_matched").collect():
        baskets.setdefault((r.sessionid, r.visit_no), set()).update([r.topic] if r.topic_matched else [])
    counts = {}
    for basket in baskets.values():
        for size in range(1, len(basket) + 1):
            for chosen in combinations(sorted(basket), size):
                counts[chosen] = counts.get(chosen, 0) + 1
    expected = {
        (" ".join(s for s in chosen if s != member), member): n
        for chosen, n in counts.items() if len(chosen) > 1 and n * 200 >= len(baskets) for member in chosen
    }
    got = {(r.given, r.section): r.set_visits for r in plans.section_associations(spark, small).collect()}
    assert got == expected
