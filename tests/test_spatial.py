"""The grid nearest-neighbour and radius joins equal a brute-force scan."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from vigilmap.operators import spatial
from vigilmap.operators.spatial import knn, radius_counts


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    x = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, x)))


def make_points(seed, n, city, lat0, lon0, spread):
    rnd = random.Random(seed)
    pts = [(city, i, lat0 + rnd.uniform(-spread, spread), lon0 + rnd.uniform(-spread, spread))
           for i in range(n)]
    # Repeated coordinates and a far outlier.
    pts.append((city, n, pts[0][2], pts[0][3]))
    pts.append((city, n + 1, lat0 + 0.5, lon0 - 0.7))
    return pts


def test_knn_equals_brute_force(spark):
    pts = make_points(1, 200, "a", 52.4, -1.9, 0.05) + make_points(2, 50, "b", 55.9, -3.2, 0.02)
    tgt = make_points(3, 30, "a", 52.4, -1.9, 0.03) + make_points(4, 5, "b", 55.9, -3.2, 0.01)
    P = spark.createDataFrame(pts, "city string, pid long, lat double, lon double")
    T = spark.createDataFrame(tgt, "city string, tid long, lat double, lon double")
    got = {(r["city"], r["pid"], r["rank"]): (r["tid"], r["distance_km"])
           for r in knn(P, T, by=["city"], point_key="pid", target_key="tid", k=3).collect()}
    for city, pid, plat, plon in pts:
        cands = sorted((hav((plat, plon), (t[2], t[3])), t[1]) for t in tgt if t[0] == city)
        for rank, (d, tid) in enumerate(cands[:3], start=1):
            g = got[(city, pid, rank)]
            assert g[0] == tid and abs(g[1] - d) < 1e-9


def test_knn_excluding_self(spark):
    pts = make_points(5, 60, "a", 52.4, -1.9, 0.02)
    P = spark.createDataFrame(pts, "city string, pid long, lat double, lon double")
    T = P.withColumnRenamed("pid", "tid")
    rows = knn(P, T, by=["city"], point_key="pid", target_key="tid", k=1,
               exclude_self=True).collect()
    assert len(rows) == len(pts)
    assert all(r["pid"] != r["tid"] for r in rows)


def test_radius_counts_equal_brute_force(spark):
    cen = make_points(6, 40, "a", 52.4, -1.9, 0.03)
    tgt = make_points(7, 300, "a", 52.4, -1.9, 0.04)
    C = spark.createDataFrame(cen, "city string, cid long, lat double, lon double")
    T = spark.createDataFrame(tgt, "city string, tid long, lat double, lon double")
    got = {r["cid"]: (r["near"], r["far"]) for r in radius_counts(
        C, T, by=["city"], centre_key="cid", radii_km={"near": 0.5, "far": 1.0}).collect()}
    for _, cid, lat, lon in cen:
        d = [hav((lat, lon), (t[2], t[3])) for t in tgt]
        assert got[cid] == (sum(x <= 0.5 for x in d), sum(x <= 1.0 for x in d))


def test_city_without_targets_gives_no_rows(spark):
    P = spark.createDataFrame([("z", 1, 50.0, 0.0)], "city string, pid long, lat double, lon double")
    T = spark.createDataFrame([("a", 1, 50.0, 0.0)], "city string, tid long, lat double, lon double")
    assert knn(P, T, by=["city"], point_key="pid", target_key="tid").count() == 0
    assert knn(P, T.filter(F.lit(False)), by=["city"], point_key="pid",
               target_key="tid").count() == 0


def test_sums_around_crowded_points_equal_brute_force(spark, monkeypatch):
    """Several blocks of neighbours lie within the circles, and the points of a cell are dealt to tasks."""
    monkeypatch.setattr(spatial, "POINTS_PER_TASK", 100)
    pick = random.Random(8)
    around = lambda n: [("a", 52.4 + pick.gauss(0, 0.004), -1.9 + pick.gauss(0, 0.006)) for _ in range(n)]
    points, targets = around(300), [(*t, [pick.randint(0, 3), 1]) for t in around(1500)]
    got = spatial.sums_within(spark.createDataFrame(points, "city string, lat double, lon double"),
                              spark.createDataFrame(targets, "city string, lat double, lon double, n array<long>"),
                              by=["city"], radii_km={"near": 0.5, "far": 1.0}, counts="n")
    found = {(r.lat, r.lon): (r.near, r.far) for r in got.collect()}
    assert len(found) == 300
    for _, lat, lon in points:
        away = [(hav((lat, lon), t[1:3]), t[3]) for t in targets]
        assert found[lat, lon] == tuple([sum(n[k] for d, n in away if d <= r) for k in (0, 1)] for r in (0.5, 1.0))
