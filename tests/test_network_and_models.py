"""Zone flow rank against a direct solve; models against held-out data."""

import datetime as dt
import os

import numpy as np
from hackney.plans.network import zone_flow_rank


def _direct_solution(edges):
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    return {v: r[ix[v]] for v in ids}


def test_flow_rank_matches_direct_solve(spark):
    # Made-up trips: zone 4 only receives trips (dangling), 1->1 is a loop,
    # and the trips with a NULL zone are ignored.
    pairs = [(1, 2)] * 3 + [(2, 3), (3, 1), (1, 1), (2, 4), (3, 4), (None, 2), (2, None)]
    trips = spark.createDataFrame(pairs, "pu_location_id int, do_location_id int")
    got = {r["location_id"]: r["rank"] for r in zone_flow_rank(trips).collect()}
    edges = {}
    for a, b in pairs:
        if a is not None and b is not None:
            edges[(a, b)] = edges.get((a, b), 0) + 1
    expected = _direct_solution([(a, b, c) for (a, b), c in edges.items()])
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-12
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-10
