"""Stores that grow by deliveries: visits, visitor summaries and section names."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmart.operators.visits import sessionize, visit_metrics
from logmart.plans.audience import active_visitors, summarize_days
from logmart.plans.layers import VISIT_COLUMNS
from logmart.plans.section_history import SectionNames
from logmart.plans.visit_store import VisitStore

DAY = datetime.date(2024, 3, 1)
GAP = datetime.timedelta(minutes=31)


def split(times):
    """Visits of one visitor's hit times as tuples of times."""
    visits = []
    for t in sorted(times):
        if visits and t - visits[-1][-1] < GAP:
            visits[-1].append(t)
        else:
            visits.append([t])
    return visits


def test_visits_follow_late_hits(spark, scratch, monkeypatch):
    random = np.random.default_rng(1)
    hits = [(DAY + datetime.timedelta(days=int(random.integers(0, 4))), f"v{random.integers(0, 6)}" if i % 3 else "-",
             datetime.datetime(2024, 3, 1) + datetime.timedelta(seconds=int(random.integers(0, 172_800)))) for i in range(700)]
    start = datetime.datetime(2024, 3, 9)  # gaps of exactly 31 minutes and just below, joined by a late hit
    hits += [(DAY, "x", start), (DAY, "x", start + GAP), (DAY, "x", start + GAP * 2 - datetime.timedelta(milliseconds=1)), (DAY + datetime.timedelta(days=2), "x", start + GAP / 2)]
    table = spark.createDataFrame(hits, "load_date date, sessionid string, time timestamp").cache()
    expected, before = [], []
    for day in sorted({h[0] for h in hits}):
        store = VisitStore(spark, f"{scratch}/visits")
        arrived = table.where(F.col("load_date") == F.lit(day))
        if day == DAY + datetime.timedelta(days=1):  # a load that stops before it is recorded leaves no trace
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(store.spark, "createDataFrame", lambda *_: 1 / 0)
                store.load(day.isoformat(), arrived)
        store.load(day.isoformat(), arrived)
        store.load(day.isoformat(), arrived)
        known = {h[1:] for h in hits if h[0] < day}
        loaded = [h for h in hits if h[0] <= day]
        after = [(v, visit) for v in {h[1] for h in loaded} for visit in split([h[2] for h in loaded if h[1] == v])]
        new_hits = {h[1:] for h in hits if h[0] == day}
        has_new = [any((v, t) in new_hits for t in visit) for v, visit in after]
        has_old = [any((v, t) in known for t in visit) for v, visit in after]
        expected.append((day.isoformat(), sum(h[0] == day for h in hits), sum(not o for o in has_old), sum(n and o for n, o in zip(has_new, has_old)),
                         len(before) - sum(has_old), len(after)))
        before = after
    assert sorted(map(tuple, store.loads().collect())) == expected
    assert sum(row[4] for row in expected) > 0
    assert sorted(store.visits().collect()) == sorted(visit_metrics(sessionize(table)).select(*VISIT_COLUMNS).collect())


def test_summaries_answer_any_range(spark, scratch):
    days = [DAY + datetime.timedelta(days=i) for i in range(12)]
    rows = [(d, i % 3 or None, f"v{(i * 7 + n * 150) % 2_500}") for n, d in enumerate(days) if n != 5 for i in range(900)] + [(days[0], 9, "-"), (days[0], 4, "-")]
    fact = spark.createDataFrame(rows, "date date, topic_id int, sessionid string")
    topics = spark.createDataFrame([(1, "a"), (2, "b"), (4, "only unknown")], "id int, label string")
    summarize_days(fact.where(F.col("date") < F.lit(days[8])), topics, scratch + "/s")
    summarize_days(fact.where(F.col("date") >= F.lit(days[8])), topics, scratch + "/s")
    labels = {1: "a", 2: "b", 4: "only unknown"}

    def exact(length, first, last):
        found = {}
        for end in days[first:last + 1]:
            for d, topic_id, visitor in rows:
                if 0 <= (end - d).days < length:
                    for topic in {labels.get(topic_id), None}:
                        found.setdefault((end, topic), set()).add(visitor)
        return {k: len(v - {"-"}) for k, v in found.items()}

    for length, first, last in ((7, 0, 11), (1, 3, 6), (3, 9, 9)):
        bounds = () if last == 11 else (days[first].isoformat(), days[last].isoformat())
        found = {(r.date, r.topic): r.visitors_est for r in active_visitors(spark, scratch + "/s", length, *bounds).collect()}
        wanted = exact(length, first, last)
        assert found.keys() == wanted.keys()
        assert all(abs(found[k] - n) <= 0.05 * n for k, n in wanted.items())


def test_section_names_keep_their_history(spark, scratch):
    names = SectionNames(spark, scratch)
    d1, d2, d3, d4 = (datetime.date(2024, 3, d) for d in (1, 10, 20, 30))

    def deliver(day, labels):
        names.deliver(spark.createDataFrame(list(labels.items()), "id int, label string"), day)

    deliver(d1, {1: "a", 2: "b", 3: "c"})
    deliver(d2, {1: "a", 2: "B", 3: "c", 4: "new"})
    deliver(d2, {1: "ignored"})
    deliver(d3, {1: "a", 2: "b", 4: "new"})
    deliver(d4, {1: "a", 2: "b", 3: "c", 4: "new"})
    deliver(d1, {1: "ignored"})
    expected = {(1, "a", None, None), (2, "b", None, d2), (2, "B", d2, d3), (2, "b", d3, None), (3, "c", None, d3), (3, "c", d4, None), (4, "new", None, None)}
    assert set(map(tuple, names.versions().collect())) == expected
    fact = spark.createDataFrame([(2, datetime.date(2024, 3, d)) for d in (9, 10, 10, 19, 20)] + [(None, d1), (1, d1), (77, d1)], "topic_id int, date date")
    views = {(r.topic_id, r.label, r.valid_from): r.views for r in names.named_views(fact).collect()}
    assert len(views) == 7 and {k: v for k, v in views.items() if v} == {(2, "b", None): 1, (2, "B", d2): 3, (2, "b", d3): 1, (1, "a", None): 1}
