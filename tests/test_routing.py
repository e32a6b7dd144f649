"""Batch routing equals a brute-force shortest-path search."""

from __future__ import annotations

import math
import random

import pytest

from vigilmap.operators import routing
from vigilmap.operators.network import DEFAULT_PENALTY


def random_graph(seed: int, n: int = 40, m: int = 120):
    rnd = random.Random(seed)
    edges = []
    for _ in range(m):
        u, v = rnd.randrange(n), rnd.randrange(n)
        if u == v:
            continue
        length = None if rnd.random() < 0.05 else rnd.uniform(5, 200)
        risk = None if rnd.random() < 0.05 else rnd.random()
        edges.append(("c", u, v, 0, length, risk))
        if rnd.random() < 0.1:  # a parallel edge
            edges.append(("c", u, v, 1, rnd.uniform(5, 200), rnd.random()))
    seen, unique = set(), []
    for e in edges:
        if (e[1], e[2], e[3]) not in seen:
            seen.add((e[1], e[2], e[3]))
            unique.append(e)
    return unique


def weight(e, kind):
    length = 1.0 if e[4] is None else e[4]
    if kind == "shortest":
        return length
    return length * (1 + DEFAULT_PENALTY * (0.0 if e[5] is None else e[5]))


def brute_force(edges, kind, s, t):
    dist = {s: 0.0}
    for _ in range(len(edges) + 1):
        changed = False
        for e in edges:
            if e[1] in dist and dist[e[1]] + weight(e, kind) < dist.get(e[2], math.inf) - 1e-12:
                dist[e[2]] = dist[e[1]] + weight(e, kind)
                changed = True
        if not changed:
            break
    return dist.get(t)


@pytest.mark.parametrize("seed", [1, 2])
def test_routes_equal_brute_force(spark, seed):
    edges = random_graph(seed)
    E = spark.createDataFrame(edges, "city string, src long, dst long, edge_key int, "
                                     "length double, risk_score double")
    rnd = random.Random(seed + 100)
    reqs, rid = [], 0
    for _ in range(30):
        s, t = rnd.randrange(40), rnd.randrange(40)
        for kind in ("shortest", "safest"):
            reqs.append((rid, "c", kind, None, s, t))
            rid += 1
    reqs.append((rid, "c", "safest", None, None, 3))
    R = spark.createDataFrame(reqs, "rid long, city string, kind string, penalty double, "
                                    "source long, target long")
    got = {r["rid"]: r for r in routing.route(R, E).collect()}
    by_key = {(e[1], e[2], e[3]): e for e in edges}
    for rid, _, kind, _, s, t in reqs:
        r = got[rid]
        if s is None:
            assert r["status"] == "unreachable"
            continue
        want = brute_force(edges, kind, s, t)
        if want is None:
            assert r["status"] == "unreachable" and r["path"] is None
            continue
        assert r["weight"] == pytest.approx(want, rel=1e-9)
        assert r["status"] == ("same_node" if s == t else "ok")
        # The path walks real edges and its edge weights add up to the total.
        steps = list(zip(r["path"][:-1], r["path"][1:], r["edge_keys"]))
        assert sum(weight(by_key[step], kind) for step in steps) == pytest.approx(want)
    for rid in range(0, 60, 2):
        short, safe = got[rid], got[rid + 1]
        if short["status"] == "ok":
            e_short = [by_key[x] for x in zip(short["path"][:-1], short["path"][1:],
                                               short["edge_keys"])]
            e_safe = [by_key[x] for x in zip(safe["path"][:-1], safe["path"][1:],
                                              safe["edge_keys"])]
            assert sum(weight(e, "shortest") for e in e_safe) >= short["weight"] - 1e-9
            assert safe["weight"] <= sum(weight(e, "safest") for e in e_short) + 1e-9


def test_requests_from_one_source_are_split_and_searched_once(spark, monkeypatch):
    search = routing._search_group

    def watched(requests, edges):
        assert len(requests) <= 200 and not requests.duplicated(["source", "target"]).any()
        return search(requests, edges)

    monkeypatch.setattr(routing, "_search_group", watched)
    monkeypatch.setattr(routing, "ROUTES_PER_GROUP", 100, raising=False)
    # A made-up street of 1,000 nodes; every route starts at its first and is asked for twice.
    E = spark.createDataFrame([("c", i, i + 1, 0, 1.0, 0.0) for i in range(999)],
                              "city string, src long, dst long, edge_key int, length double, risk_score double")
    R = spark.createDataFrame([(i, "c", "shortest", None, 0, i % 1000) for i in range(2000)] +
                              [(2000, None, "shortest", None, 0, 5)],
                              "rid long, city string, kind string, penalty double, source long, target long")
    got = {r["rid"]: (r["status"], r["weight"]) for r in routing.route(R, E).select("rid", "status", "weight").collect()}
    want = {i: ("ok" if i % 1000 else "same_node", float(i % 1000)) for i in range(2000)}
    assert got == want | {2000: ("unreachable", None)}
