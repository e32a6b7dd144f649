"""Routes and navigation over a small made-up town, with results worked out by hand.

The walk of the first part goes north along High Street (100 m), east through
Mill Lane (60 m) and a 10 m passage, south and then east on Dock Road (50 and
80 m)."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from vigilmap.operators import navigation as nav
from vigilmap.plans import network

PLACES = {1: (0.0, 0.0), 2: (0.001, 0.0), 3: (0.001, 0.001), 4: (0.001, 0.002), 5: (0.0, 0.002), 6: (0.0, 0.003)}
WALK = [(1, 2, 100.0, 0.2, "High Street"), (2, 3, 60.0, 0.9, "Mill Lane"), (3, 4, 10.0, None, "a footpath"),
        (4, 5, 50.0, 0.5, "Dock Road"), (5, 6, 80.0, 0.4, "Dock Road")]


def rows(df, *columns):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def walk(spark):
    steps = spark.createDataFrame([(7, n, "c", a, b, 0, length, risk) for n, (a, b, length, risk, _) in enumerate(WALK)],
                                  "rid long, seq int, city string, src long, dst long, edge_key int, length double, "
                                  "risk_score double")
    labels = spark.createDataFrame([("c", a, b, 0, label) for a, b, _, _, label in WALK],
                                   "city string, src long, dst long, edge_key int, label string")
    nodes = spark.createDataFrame([("c", n, lat, lon) for n, (lat, lon) in PLACES.items()],
                                  "city string, node_id long, y double, x double")
    return nav.route_segments(steps, labels, nodes).checkpoint()


def banded(spark, risks):
    segments = spark.createDataFrame([(1, n, r) for n, r in enumerate(risks)], "rid long, seq int, risk_score double")
    return [band for _, band in rows(nav.risk_bands(segments), "seq", "band")]


def test_segments(walk):
    assert rows(walk, "seq", "length", "risk_score", "label", "bearing", "start_m") == [
        (0, 100.0, 0.2, "High Street", 0.0, 0.0), (1, 60.0, 0.9, "Mill Lane", 90.0, 100.0),
        (2, 10.0, 0.0, "a footpath", 90.0, 160.0), (3, 50.0, 0.5, "Dock Road", 180.0, 170.0),
        (4, 80.0, 0.4, "Dock Road", 90.0, 220.0)]


def test_cumulative_distance(walk):
    assert rows(nav.cumulative_distance(walk), "node_index", "walked_m", "total_m") == [
        (0, 0.0, 300.0), (1, 100.0, 300.0), (2, 160.0, 300.0), (3, 170.0, 300.0), (4, 220.0, 300.0), (5, 300.0, 300.0)]


def test_risk_bands(spark, walk):
    assert rows(nav.risk_bands(walk), "seq", "band") == [(0, "low"), (1, "high"), (2, "low"), (3, "medium"), (4, "medium")]
    assert banded(spark, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]) == ["low", "low", "low", "medium", "medium", "high"]
    assert banded(spark, [0.9, 0.1]) == ["medium", "low"] and banded(spark, [0.9]) == ["low"]


def test_risk_stretches(walk):
    found = nav.risk_stretches(walk, nav.risk_bands(walk)).orderBy("stretch").collect()
    assert [(r["band"], r["first_seq"], r["last_seq"], r["length_m"]) for r in found] == [
        ("low", 0, 0, 100.0), ("high", 1, 1, 60.0), ("low", 2, 2, 10.0), ("medium", 3, 4, 130.0)]
    assert [[tuple(p) for p in r["points"]] for r in found] == [
        [PLACES[1], PLACES[2]], [PLACES[2], PLACES[3]], [PLACES[3], PLACES[4]], [PLACES[4], PLACES[5], PLACES[6]]]


def test_street_runs(spark, walk):
    columns = ["step", "label", "distance_m", "start_bearing", "end_bearing", "end_index"]
    assert rows(nav.street_runs(walk), *columns) == [
        (1, "High Street", 100.0, 0.0, 0.0, 1), (2, "Mill Lane", 70.0, 90.0, 90.0, 3), (3, "Dock Road", 130.0, 180.0, 90.0, 5)]
    # Short runs fold one by one, and what then stands side by side stays apart.
    segments = [(1, n, label, length, 10.0 * n) for n, (label, length) in
                enumerate([("A", 100.0), ("B", 10.0), ("C", 10.0), ("A", 50.0)])]
    folded = nav.street_runs(spark.createDataFrame(segments, "rid long, seq int, label string, length double, bearing double"))
    assert rows(folded, *columns) == [(1, "A", 120.0, 0.0, 20.0, 3), (2, "A", 50.0, 30.0, 30.0, 4)]


@pytest.fixture(scope="module")
def instructions(spark, walk):
    ends = spark.createDataFrame([(7, "Old Mill")], "rid long, destination string")
    return nav.directions(nav.street_runs(walk), ends)


def test_directions(instructions):
    assert [tuple(r) for r in instructions.orderBy("step").select("step", "instruction", "distance_m").collect()] == [
        (1, "Head north on High Street", 100.0), (2, "Turn right onto Mill Lane", 70.0),
        (3, "Turn right onto Dock Road", 130.0), (4, "Arrive at Old Mill", None)]


def test_progress(walk, instructions):
    found = nav.route_progress(nav.cumulative_distance(walk), nav.street_runs(walk), instructions).orderBy("node_index")
    first, second, third = (i + s for i, s in (("Head north on ", "High Street"), ("Turn right onto ", "Mill Lane"),
                                               ("Turn right onto ", "Dock Road")))
    # 83.33 m a minute: 300 m are 3.6 minutes, 200 m 2.4.
    assert [tuple(r)[1:] for r in found.collect()] == [
        (0, 1, first, second, 300.0, 4, False), (1, 2, second, third, 200.0, 2, False), (2, 2, second, third, 140.0, 2, False),
        (3, 3, third, None, 130.0, 2, False), (4, 3, third, None, 80.0, 1, False), (5, 3, third, None, 0.0, 0, True)]


def test_risk_ahead(spark, walk):
    cumulative, bands = nav.cumulative_distance(walk), nav.risk_bands(walk)
    alerts = lambda metres: [a for _, a in rows(nav.risk_ahead(cumulative, bands, walk, metres), "node_index", "alert")]
    assert alerts(100.0) == [True, True, False, False, False, False]
    assert alerts(99.9) == [False, True, False, False, False, False]


# From node 1 to node 4 the way by node 2 is short and risky, that by node 3
# long and safe.  Nothing leads back, and nothing leads to node 7.
NODES = {1: (0.0, 0.0), 2: (0.001, 0.0), 3: (0.0, 0.001), 4: (0.001, 0.001), 7: (0.02, 0.02)}
EDGES = [(1, 2, 0, 100.0, 0.0), (2, 4, 0, 50.0, 1.0), (2, 4, 1, 70.0, 0.5), (1, 3, 0, 120.0, 0.0), (3, 4, 0, 80.0, None)]
POIS = [(10, "Old Mill", 1), (11, "Castle", 4), (12, "Far Tower", 7)]


@pytest.fixture
def town(spark, monkeypatch):
    nodes = spark.createDataFrame([("c", n, lat, lon) for n, (lat, lon) in NODES.items()],
                                  "city string, node_id long, y double, x double")
    edges = spark.createDataFrame([("c", *e) for e in EDGES],
                                  "city string, src long, dst long, edge_key int, length double, risk_score double")
    pois = spark.createDataFrame([("c", ref, name, *NODES[n]) for ref, name, n in POIS],
                                 "city string, poi_ref long, name string, lat double, lon double")
    to_castle = (*NODES[1], *NODES[4])
    requests = spark.createDataFrame(
        [(1, "c", None, None, *to_castle, None), (2, "c", None, None, *to_castle, 0.1),
         (3, "c", None, None, *NODES[4], *NODES[1], None), (4, "c", None, None, *NODES[4], *NODES[4], None)]
        + [(n, "c", start, end, None, None, None, None, None) for n, (start, end) in enumerate(
            [("old mill", "CASTLE"), ("Castle", "Castle"), ("Nowhere", "Castle"), ("Castle", "Nowhere"),
             ("Castle", "Old Mill"), ("castle", "cast")], 5)],
        "request_id long, city string, start_name string, end_name string, start_lat double, start_lon double, "
        "end_lat double, end_lon double, risk_penalty double")
    profile = spark.createDataFrame([("c", *NODES[1]), ("other", None, None)], "city string, hub_lat double, hub_lon double")

    class Town(network.NetworkStages):
        def __init__(self, spark, folder):
            self.spark, self.raw = spark, SimpleNamespace(street_nodes=nodes, route_requests=requests, city_profile=profile)

        @property
        def risk_edges(self):
            return edges

    Town.pois = Town.attractions = property(lambda self: pois)

    monkeypatch.setattr(network, "NetworkStages", Town)


def by_key(df, key="request_id"):
    return {r[key]: tuple(round(v, 9) if isinstance(v, float) else v for v in r[1:]) for r in df.collect()}


def test_safest_against_shortest_way(spark, town):
    third = round(1 / 3, 9)
    assert by_key(network.compare_routes(spark, "")) == {
        1: ("ok", 0.15, 0.2, third, 0.0, 0.05, third, False, 150.0, 200.0),
        # At a penalty of 0.1 the risky way costs 155.
        2: ("ok", 0.15, 0.15, third, third, 0.0, 0.0, True, 150.0, 155.0),
        3: ("unreachable", None, None, None, None, None, None, None, None, None),
        4: ("same_node", 0.0, 0.0, None, None, 0.0, None, True, 0.0, 0.0)}


def test_ways_between_landmarks(spark, town):
    found = {r["request_id"]: r for r in network.route_between_landmarks(spark, "").collect()}
    assert {n: r["status"] for n, r in found.items()} == {
        5: "ok", 6: "same_name", 7: "start_not_found", 8: "end_not_found", 9: "unreachable", 10: "same_node"}
    assert found[5]["path"] == [1, 3, 4] and found[10]["path"] == [4] and found[9]["path"] is None
    assert (found[5]["start_poi_ref"], found[5]["end_poi_ref"], found[5]["safe_km"]) == (10, 11, 0.2)
    assert by_key(network.route_metrics(spark, "")) == {5: (2, 0.2, 0.0), 10: (0, 0.0, None)}


def test_line_of_a_route(spark, town):
    line = network.route_geometry(spark, "").filter("request_id = 5").orderBy("seq").collect()
    assert [tuple(r)[1:] for r in line] == [
        (0, "start", *NODES[1]), (1, "node", *NODES[1]), (2, "node", *NODES[3]), (3, "node", *NODES[4]), (4, "end", *NODES[4])]


def test_ways_from_the_hub_and_between_neighbours(spark, town):
    assert by_key(network.hub_routes(spark, "").drop("city").select("poi_ref", "reached", "safe_weight", "km", "risk"), "poi_ref") == {
        10: (True, 0.0, 0.0, None), 11: (True, 200.0, 0.2, 0.0), 12: (False, None, None, None)}
    assert rows(network.neighbour_routes(spark, "").drop("risk"), "from_poi_ref", "to_poi_ref", "reached", "safe_weight", "km") == [
        (10, 11, True, 200.0, 0.2), (10, 12, False, None, None), (11, 12, False, None, None)]
