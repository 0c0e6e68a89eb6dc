"""Graph algorithms and sketches against brute-force computations in
plain Python or NumPy, on route networks made up for the tests and on the
test tables."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.jobs import network as JN
from punctual.operators import graph
from punctual.schema import FLIGHT_SCHEMA
from punctual.sources.tables import read_flights


def flights_of(spark, legs):
    """Made-up flights, one per (origin, dest, cancelled) triple."""
    rows = [(None, "XX", "1", o, d, None, None, None, None, c, 0.0) for o, d, c in legs]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def dense_pagerank(legs, damping=0.85):
    nodes = sorted({a for a, b, _ in legs if a is not None} | {b for a, b, _ in legs if b is not None})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, _ in legs:
        if a is not None and b is not None and a != b:
            w[ix[a], ix[b]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    a = np.eye(n) - damping * (p.T + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, r / r.sum()))


# A made-up network: a hub, a cycle, a dead end, a self loop, an isolated
# pair and a null endpoint.
LEGS = [("HUB", "A", 0.0), ("HUB", "B", 0.0), ("A", "HUB", 0.0), ("B", "C", 0.0), ("C", "B", 0.0),
        ("C", "DEAD", 0.0), ("HUB", "HUB", 0.0), ("X", "Y", 0.0), ("A", "B", 1.0), ("A", "B", 0.0),
        (None, "A", 0.0), ("Z", "Z", 0.0)]


def test_pagerank_matches_dense_solve(spark):
    got = {r.airport: r.pagerank for r in graph.pagerank(flights_of(spark, LEGS)).collect()}
    want = dense_pagerank(LEGS)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-3 * v


def test_pagerank_on_test_table(spark, data_root):
    flights = read_flights(spark, os.path.join(data_root, "sf0.001"))
    legs = [(r.origin, r.dest, 0.0) for r in flights.select("origin", "dest").collect()]
    got = {r.airport: r.pagerank for r in graph.pagerank(flights).collect()}
    want = dense_pagerank(legs)
    assert max(abs(got[k] - v) / v for k, v in want.items()) <= 1e-3


def bfs(legs, source):
    adj = collections.defaultdict(set)
    nodes = set()
    for a, b, c in legs:
        nodes.update(x for x in (a, b) if x is not None)
        if c == 0.0 and a is not None and b is not None:
            adj[a].add(b)
    if source not in nodes:
        return {}
    hops, queue = {source: 0}, collections.deque([source])
    while queue:
        u = queue.popleft()
        for v in sorted(adj[u]):
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    return hops


@pytest.mark.parametrize("source", ["HUB", "C", "DEAD", "NOWHERE"])
def test_reachability_matches_bfs(spark, source):
    from punctual.functions import not_cancelled

    got = {r.airport: r.hops for r in graph.reachable_from(flights_of(spark, LEGS), source, not_cancelled()).collect()}
    assert got == bfs(LEGS, source)


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in LEGS:
        for x in (a, b):
            if x is not None:
                find(x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    got = {r.airport: r.component for r in graph.connected_components(flights_of(spark, LEGS)).collect()}
    assert got == want


def test_approximations_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    flights = read_flights(spark, data_dir)
    exact_routes = {
        r.carrier: r.n for r in flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy("carrier").agg(F.countDistinct("origin", "dest").alias("n")).collect()
    }
    for r in JN.approx_distinct_routes_per_carrier(spark, data_dir).collect():
        assert abs(r.approx_routes - exact_routes[r.carrier]) <= max(1, 0.05 * exact_routes[r.carrier])
    values = collections.defaultdict(list)
    for r in flights.where("cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL").select("carrier", "arr_delay").collect():
        values[r.carrier].append(r.arr_delay)
    for r in JN.approx_arrival_delay_quantiles(spark, data_dir).collect():
        v = np.array(sorted(values[r.carrier]))
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            assert x in v
            assert (v <= x).mean() >= q - 0.01 and (v < x).mean() <= q + 0.01
