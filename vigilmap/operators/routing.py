"""Batch least-weight routing: a table of route requests against the edge table.

Each distinct (city, kind, penalty, source, target) is searched once, however
many requests ask for it, and its path is joined back to them.  The searches
of a city are dealt into groups of about the same number of routes; a source
with more targets than that is split over several groups.  Each group receives
its searches and the city's edges (co-grouped, so the edge table is shipped to
the groups that need it, never to the driver) and runs one Dijkstra search per
source, stopping as soon as its targets are settled.  Neither the work nor the
paths that a group holds grow with the number of requests.

Weights are never negative.  Between parallel edges the lightest is
travelled (ties to the smaller edge key), and the travelled edge keys are
returned with the path so metrics and directions describe the edges walked.
"""

from __future__ import annotations

import heapq
import math
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.operators.network import DEFAULT_PENALTY, edge_cost
from vigilmap.session import ship_with_tasks, work_root

ROUTE_SCHEMA = ("rid long, status string, weight double, path array<long>, "
                "edge_keys array<int>")

# Distinct routes searched by one group, on average; a group's share of the
# work then outweighs its copy of the city's edges.
ROUTES_PER_GROUP = 256


def _search_group(requests: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Dijkstra from every distinct source of one group to its targets."""
    out = {"rid": [], "status": [], "weight": [], "path": [], "edge_keys": []}
    if requests.empty:
        return pd.DataFrame(out)
    e = edges.sort_values(["src", "dst", "w", "edge_key"]).drop_duplicates(["src", "dst"])
    codes, ids = pd.factorize(np.concatenate([e["src"].to_numpy(), e["dst"].to_numpy(),
                                              requests["source"].to_numpy(),
                                              requests["target"].to_numpy()]))
    index = {int(n): i for i, n in enumerate(ids)}
    order = np.argsort(codes[:len(e)], kind="stable")
    starts = np.searchsorted(codes[:len(e)][order], np.arange(len(ids) + 1)).tolist()
    keys = e["edge_key"].to_numpy()[order]
    steps = list(zip(codes[len(e):2 * len(e)][order].tolist(), e["w"].to_numpy(dtype=float)[order].tolist(),
                     range(len(e))))
    leaving = [steps[a:b] for a, b in zip(starts, starts[1:])]  # plain lists: read one by one, faster than arrays
    for source, reqs in requests.groupby("source", sort=False):
        s = index[int(source)]
        dist = [math.inf] * len(ids)
        dist[s] = 0.0
        pred = {}
        done = set()
        heap = [(0.0, s)]
        left = {index[int(t)] for t in reqs["target"]}
        while heap and left:
            d, u = heapq.heappop(heap)
            if u in done:
                continue
            done.add(u)
            left.discard(u)
            for v, w, j in leaving[u]:
                nd = d + w
                if nd < dist[v]:
                    dist[v] = nd
                    pred[v] = (u, j)
                    heapq.heappush(heap, (nd, v))
        for rid, t in zip(reqs["rid"], reqs["target"]):
            ti = index[int(t)]
            out["rid"].append(int(rid))
            if ti == s:
                out["status"].append("same_node")
                out["weight"].append(0.0)
                out["path"].append([int(source)])
                out["edge_keys"].append([])
            elif ti in done:
                nodes, ekeys, v = [ti], [], ti
                while v != s:
                    u, j = pred[v]
                    nodes.append(u)
                    ekeys.append(int(keys[j]))
                    v = u
                out["status"].append("ok")
                out["weight"].append(float(dist[ti]))
                out["path"].append([int(ids[n]) for n in reversed(nodes)])
                out["edge_keys"].append(list(reversed(ekeys)))
            else:
                out["status"].append("unreachable")
                out["weight"].append(None)
                out["path"].append(None)
                out["edge_keys"].append(None)
    return pd.DataFrame(out)


ship_with_tasks(__name__)


def route(requests: DataFrame, risk_edges: DataFrame) -> DataFrame:
    """Least-weight directed paths for a table of requests.

    ``requests``: rid, city, kind ('shortest' or 'safest'), penalty (null means
    the default), source and target node ids (null when an end could not be
    snapped).  Returns rid, status ('ok', 'same_node', 'unreachable'), weight,
    path (node ids) and edge_keys (the travelled parallel edge of each step).
    """
    work_root(requests.sparkSession)
    req = (requests
           .withColumn("penalty", F.when(F.col("kind") == "safest",
                                         F.coalesce(F.col("penalty"), F.lit(DEFAULT_PENALTY)))
                       .otherwise(F.lit(0.0)))
           .select("rid", "city", "kind", "penalty", "source", "target")
           .checkpoint())
    unsnapped = req.filter(F.col("source").isNull() | F.col("target").isNull()).select(
        "rid", F.lit("unreachable").alias("status"), F.lit(None).cast("double").alias("weight"),
        F.lit(None).cast("array<long>").alias("path"),
        F.lit(None).cast("array<int>").alias("edge_keys"))
    req = req.filter(F.col("source").isNotNull() & F.col("target").isNotNull())
    search = ["city", "kind", "penalty"]
    routes = req.select(*search, "source", "target").distinct()
    sources = routes.groupBy(*search, "source").agg(F.count(F.lit(1)).alias("n"))
    sizes = sources.groupBy(*search).agg(F.sum("n").alias("n_routes"))

    def groups_of(n: str):
        return F.ceil(F.col(n) / ROUTES_PER_GROUP)

    def same(left: DataFrame, right: DataFrame, keys: list[str]):
        return reduce(and_, (left[k].eqNullSafe(right[f"_{k}"]) for k in keys))

    def renamed(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.withColumnsRenamed({k: f"_{k}" for k in keys})

    for counts, keys in ((sources, [*search, "source"]), (sizes, search)):
        counts = renamed(counts, keys)
        routes = routes.join(counts, same(routes, counts, keys)).drop(*[f"_{k}" for k in keys])
    part = F.pmod(F.xxhash64("target"), groups_of("n"))
    # Parts of one source go to neighbouring groups, so no two of them meet.
    routes = (routes.withColumn("bucket", F.pmod(F.pmod(F.xxhash64("source"), groups_of("n_routes")) + part,
                                                 groups_of("n_routes")))
              .select(F.monotonically_increasing_id().alias("rid"), *search, "source", "target", "bucket")
              .checkpoint())
    gkeys = [*search, "bucket"]
    # The group list is rebuilt under fresh column names: both sides of the
    # cogroup then stem from distinct attributes.
    groups = routes.select(*[F.col(k).alias(f"_g_{k}") for k in gkeys]).distinct()
    w = (F.when(F.col("_g_kind") == "shortest", F.coalesce(F.col("length"), F.lit(1.0)))
         .otherwise(edge_cost(F.col("length"), F.col("risk_score"), F.col("_g_penalty"))))
    edges = (risk_edges.select("city", "src", "dst", "edge_key", "length", "risk_score")
             .join(groups, F.col("city") == F.col("_g_city"))
             .select(*[F.col(f"_g_{k}").alias(k) for k in gkeys], "src", "dst", "edge_key",
                     w.alias("w")))
    found = (routes.groupBy(*gkeys)
             .cogroup(edges.groupBy(*gkeys))
             .applyInPandas(lambda r, e: _search_group(r, e), ROUTE_SCHEMA))
    found = found.join(routes.select("rid", *search, "source", "target"), "rid").drop("rid")
    keys = [*search, "source", "target"]
    found = renamed(found, keys)
    answers = req.join(found, same(req, found, keys)).select("rid", "status", "weight", "path", "edge_keys")
    return answers.unionByName(unsnapped)


def travelled_edges(routes: DataFrame, risk_edges: DataFrame, city_of: DataFrame) -> DataFrame:
    """One row per step of every routed path: rid, seq, src, dst, edge_key,
    with the travelled edge's length and risk.  ``city_of`` maps rid to city."""
    steps = (routes.filter(F.size("edge_keys") > 0)
             .select("rid", F.posexplode("edge_keys").alias("seq", "edge_key"), "path")
             .select("rid", F.col("seq").cast("int"), "edge_key",
                     F.element_at("path", F.col("seq") + 1).alias("src"),
                     F.element_at("path", F.col("seq") + 2).alias("dst"))
             .join(city_of, "rid"))
    return steps.join(risk_edges.select("city", "src", "dst", "edge_key", "length", "risk_score"),
                      ["city", "src", "dst", "edge_key"], "left")


def route_metrics(routes: DataFrame, steps: DataFrame) -> DataFrame:
    """Per routed request: segments, km (unknown lengths as 0) and
    length-weighted risk (unknown risk as 0; null when the length sum is 0)."""
    L = F.coalesce(F.col("length"), F.lit(0.0))
    R = F.coalesce(F.col("risk_score"), F.lit(0.0))
    agg = steps.groupBy("rid").agg(F.sum(L).alias("_len"), F.sum(R * L).alias("_rl"),
                                   F.count(F.lit(1)).alias("_n"))
    out = routes.filter(F.col("path").isNotNull()).join(agg, "rid", "left")
    length = F.coalesce(F.col("_len"), F.lit(0.0))
    return out.select("rid", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("segments"),
                      (length / 1000.0).alias("km"),
                      F.when(length > 0, F.col("_rl") / length).alias("risk"))
