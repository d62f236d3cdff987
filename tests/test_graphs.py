"""Graph operators against brute force on small made-up graphs."""

import numpy as np

from logmart.operators.graphs import bipartite_components, pagerank


def test_components_chain_and_shared_ip(spark):
    edges = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "4"), ("e", "4"), ("f", "5"),
             ("g", "5"), ("h", "5")]
    df = spark.createDataFrame(edges, "sessionid string, ip string")
    got = {r.sessionid: r.component for r in bipartite_components(df, "sessionid", "ip").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f", "g": "f", "h": "f"}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 1), ("b", "a", 5)]
    df = spark.createDataFrame(edges, "u string, v string, w long")
    got = {r.node: r.score for r in pagerank(df, "u", "v", "w").collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for u, v, w in edges:
        weights[idx[u], idx[v]] += w
    out = weights.sum(1)
    trans = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=out[:, None] > 0)
    p = np.full(n, 1 / n)
    for _ in range(1000):
        p = 0.15 / n + 0.85 * (p @ trans + p[out == 0].sum() / n)
    assert max(abs(got[x] - p[idx[x]]) for x in nodes) < 1e-12
    assert abs(sum(got.values()) - 1) < 1e-12


def test_components_match_union_find_on_input(spark, small):
    from logmart.plans import graphs
    from logmart.plans.layers import Warehouse

    edges = {(r.sessionid, r.ip) for r in Warehouse(spark, small).clean().where("sessionid != '-'")
             .select("sessionid", "ip").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, ip in edges:
        a, b = find(("s", s)), find(("i", ip))
        if a != b:
            parent[a] = b
    members = {}
    for s, _ in edges:
        members.setdefault(find(("s", s)), set()).add(s)
    expected = {m: (min(group), len(group)) for group in members.values() for m in group}
    got = {r.sessionid: (r.group_id, r.group_size) for r in graphs.visitor_identity_groups(spark, small).collect()}
    assert got == expected


def test_components_of_a_chain_of_any_length(spark):
    """Twelve visitors linked one to the next come out as one group."""
    from logmart.operators.graphs import bipartite_components

    edges = spark.createDataFrame([(f"v{i:02}", f"ip{j}") for i in range(12) for j in (i, i + 1)], "visitor string, ip string")
    assert {r.component for r in bipartite_components(edges, "visitor", "ip").collect()} == {"v00"}
