"""Incidents around landmarks, inside boundaries, and rejected records, against
plain loops over small tables made up for the tests."""

from __future__ import annotations

import json
import random
from collections import Counter

from test_spatial import hav
from vigilmap.operators import rejects
from vigilmap.operators.cleaning import clean_incidents, clean_pois
from vigilmap.operators.surroundings import attraction_incident_profile, boundary_coverage
from vigilmap.plans import streams
from vigilmap.sources.files import read_boundary_geojson
from vigilmap.sources.tables import RawTables

SEASONS = ["winter", "spring", "summer", "autumn"]


def test_attraction_profile_equals_brute_force(spark):
    pick = random.Random(3)

    def near():
        return 52.4 + pick.uniform(-0.01, 0.01), -1.9 + pick.uniform(-0.01, 0.01)

    incidents = [("a", *near(), pick.choice("xyz"), pick.choice(SEASONS)) for _ in range(300)]
    incidents += incidents[:40] + [("b", *near(), "x", "winter")]
    pois = [("a", i, f"n{i % 5}", "museum", *near()) for i in range(12)]
    pois += [("a", 90, "twin", "gallery", *pois[0][4:]), ("a", 91, "far", "museum", 53.0, -1.0),
             ("c", 92, "elsewhere", "museum", 52.4, -1.9), ("a", 93, None, "museum", 52.4, -1.9),
             ("a", 94, "inn", "hotel", 52.4, -1.9)]
    got = attraction_incident_profile(
        spark.createDataFrame(pois, "city string, poi_ref long, name string, poi_type string, lat double, lon double"),
        spark.createDataFrame(incidents, "city string, latitude double, longitude double, category string, season string"))
    want = []
    for city, ref, name, kind, lat, lon in pois:
        if name is None or kind == "hotel":
            continue
        away = [(hav((lat, lon), i[1:3]), i) for i in incidents if i[0] == city]
        close = [i for d, i in away if d <= 0.5]
        category = min(Counter(i[3] for i in close).items(), key=lambda c: (-c[1], c[0]), default=(None,))[0]
        season = min(Counter(i[4] for i in close).items(), key=lambda c: (-c[1], SEASONS.index(c[0])), default=(None,))[0]
        want.append((city, ref, name, len(close), sum(d <= 1 for d, _ in away), category, season))
    ranks = {}
    for city in "ac":
        ordered = sorted((-r[3], r[1]) for r in want if r[0] == city)
        ranks |= {ref: rank for rank, (_, ref) in enumerate(ordered, 1)}
    assert {tuple(r) for r in got.collect()} == {(*r, ranks[r[1]]) for r in want}


CITIES = ("city string, display_name string, nation string, source_key string, min_lat double, min_lon double, "
          "max_lat double, max_lon double")


def crimes(spark, rows):
    return spark.createDataFrame(
        [(f"2024-01/2024-01-{force}-street.csv", lat, lon, zone, "2024-01", "Theft", "z", f"id{i}", None)
         for i, (force, lat, lon, zone) in enumerate(rows)],
        "source_file string, latitude double, longitude double, lsoa_code string, month string, crime_type string, "
        "lsoa_name string, crime_id string, ingested_at timestamp")


def test_boundary_coverage_with_hole_and_parts(spark, tmp_path):
    cities = spark.createDataFrame([("a", "Aville", "england", "fa", 0.0, 0.0, 2.0, 2.0)], CITIES)
    square = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]
    parts = [[[[10, 10], [11, 10], [11, 11], [10, 10]]], [[[0, 0], [1, 0], [0, 1], [0, 0]]]]
    features = [(" AVILLE ", "Polygon", square), ("Other", "MultiPolygon", parts), ("Dot", "Point", [0.5, 0.5])]
    (tmp_path / "areas.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"city": c}, "geometry": {"type": t, "coordinates": x}}
        for c, t, x in features]}))
    boundaries = read_boundary_geojson(spark, str(tmp_path / "areas.geojson"))
    rows = [("fa", 0.5, 0.25, "z"), ("fa", 0.5, 0.25, "z"), ("fa", 1.5, 1.5, "z"), ("fa", 3.5, 0.5, "z"),
            ("other", 0.5, 3.5, "z"), ("fa", None, 0.5, "z"), ("fa", 10.2, 10.9, "z")]
    got = {r.city: tuple(r)[1:] for r in boundary_coverage(boundaries, crimes(spark, rows), cities).collect()}
    # Clean are the first three: two in the ring, one in its hole.
    assert got == {" AVILLE ": (4, 2, 1, 0.5), "Other": (3, 0, 0, 0.0), "Dot": (0, 0, 0, None)}


def test_rejected_incidents_name_the_first_rule(spark):
    cities = spark.createDataFrame([("a", "Aville", "england", "fa", 0.0, 0.0, 2.0, 2.0)], CITIES)
    found = rejects.rejected_incidents(crimes(spark, [
        ("fa", 1.0, 1.0, "z"), ("fb", None, 1.0, None), ("fa", None, 9.0, None), ("fa", 9.0, 1.0, None),
        ("fa", 2.0, 2.0, None)]), cities)
    assert {(r.crime_id, r.city, r.reason) for r in found.collect()} == {
        ("id1", None, "unknown_city"), ("id2", "a", "no_coordinates"), ("id3", "a", "outside_box"), ("id4", "a", "no_zone")}


def test_every_record_is_kept_or_rejected(spark):
    from conftest import data_root
    folder = str(data_root() / "odd")
    raw = RawTables(spark, folder)
    found = Counter((r.feed, r.reason) for r in streams.rejected_records(spark, folder).collect())
    clean = clean_incidents(raw.street_crimes, raw.city_profile).count()
    assert sum(n for (feed, _), n in found.items() if feed == "incidents") + clean == raw.street_crimes.count()
    types = [r[0] for r in raw.poi_features.select("tourism").distinct().collect() if r[0]]
    usable = clean_pois(raw.poi_features.fillna("none", ["tourism"]), raw.city_profile, [*types, "none"]).count()
    assert sum(n for (feed, _), n in found.items() if feed == "pois") + usable == raw.poi_features.count()
    assert sum(streams.rejected_records(spark, folder).groupBy("feed").count().toPandas()["count"]) == sum(found.values())
