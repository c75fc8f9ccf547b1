"""Graph jobs against brute-force versions on small made-up graphs."""

import numpy as np

from basketcast.operators.graph import connected_components, weighted_pagerank

EDGES = [(1, 2, 1.0), (2, 3, 0.0), (5, 4, 2.0), (7, 8, 1.0), (8, 9, 3.0), (9, 7, 0.5), (10, 11, 0.0), (3, 1, 1.0)]


def _edges(spark, rows):
    return spark.createDataFrame(rows, "aid bigint, neighbor bigint, weight double")


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in EDGES:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    got = {r["aid"]: r["component"] for r in connected_components(_edges(spark, EDGES)).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1, 1.0) for i in range(1, 40)]
    got = {r["aid"]: r["component"] for r in connected_components(_edges(spark, rows)).collect()}
    assert got == {i: 1 for i in range(1, 41)}


def test_pagerank_matches_power_iteration(spark):
    nodes = sorted({a for a, _, _ in EDGES} | {b for _, b, _ in EDGES})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in EDGES:
        out[idx[a]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        inflow = np.zeros(n)
        for a, b, w in EDGES:
            if out[idx[a]] > 0:
                inflow[idx[b]] += rank[idx[a]] * w / out[idx[a]]
        dangling = sum(rank[i] for i in range(n) if out[i] == 0)
        rank = 0.15 / n + 0.85 * (inflow + dangling / n)
    got = {r["aid"]: r["rank"] for r in weighted_pagerank(_edges(spark, EDGES)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - rank[idx[node]]) < 1e-9


def test_item_rank_job_matches_power_iteration(spark, data_root):
    from basketcast.plans import stored

    path = f"{data_root}/sf0.001"
    edges = [(r["aid"], r["neighbor"], r["weight"]) for r in stored.decode_stored_matrix(spark, path).collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, _, _ in edges])
    dst = np.array([idx[b] for _, b, _ in edges])
    w = np.array([x for _, _, x in edges], dtype=float)
    out = np.bincount(src, weights=w, minlength=n)
    p = np.where(out[src] > 0, w / np.where(out[src] > 0, out[src], 1.0), 0.0)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        inflow = np.bincount(dst, weights=rank[src] * p, minlength=n)
        rank = 0.15 / n + 0.85 * (inflow + rank[out == 0].sum() / n)
    got = {r["aid"]: r["rank"] for r in stored.item_rank(spark, path).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[a] - rank[idx[a]]) for a in nodes) < 1e-9
