"""Column functions: distances, bearings, turns, calendar, slugs and shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vigilmap.functions import (bearing_deg, category_slug, compass_point, haversine_km,
                                representative_point, season_of_month, street_label,
                                turn_angle, turn_phrase)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_haversine_matches_closed_form(spark):
    got = one(spark, haversine_km(F.lit(52.0), F.lit(-1.0), F.lit(52.01), F.lit(-1.02)))
    p1, p2 = math.radians(52.0), math.radians(52.01)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(-0.02) / 2) ** 2)
    assert got == pytest.approx(2 * 6371 * math.asin(math.sqrt(a)), rel=1e-12)


def test_haversine_of_antipodes_is_capped(spark):
    got = one(spark, haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)))
    assert got == pytest.approx(math.pi * 6371, rel=1e-9)


@pytest.mark.parametrize("lat2,lon2,expected", [(1.0, 0.0, "north"), (0.0, 1.0, "east"),
                                                (-1.0, 0.0, "south"), (0.0, -1.0, "west"),
                                                (1.0, 1.0, "northeast")])
def test_compass_points(spark, lat2, lon2, expected):
    b = bearing_deg(F.lit(0.0), F.lit(0.0), F.lit(lat2), F.lit(lon2))
    assert one(spark, compass_point(b)) == expected


@pytest.mark.parametrize("bearing,expected", [(22.4, "north"), (22.5, "northeast"), (337.5, "north")])
def test_compass_edges(spark, bearing, expected):
    assert one(spark, compass_point(F.lit(bearing))) == expected


@pytest.mark.parametrize("prev,cur,angle", [(350.0, 10.0, 20.0), (10.0, 350.0, -20.0),
                                            (0.0, 90.0, 90.0), (90.0, 0.0, -90.0)])
def test_turn_angle_wraps_like_a_non_negative_modulo(spark, prev, cur, angle):
    assert one(spark, turn_angle(F.lit(prev), F.lit(cur))) == pytest.approx(angle)


@pytest.mark.parametrize("angle,phrase", [(10.0, "Continue straight"), (30.0, "Turn slightly right"),
                                          (-30.0, "Turn slightly left"), (90.0, "Turn right"),
                                          (-90.0, "Turn left"), (170.0, "Make a sharp turn / U-turn"),
                                          (45.0, "Turn slightly right"), (135.0, "Turn right"),
                                          (-135.0, "Turn left"), (-136.0, "Make a sharp turn / U-turn")])
def test_turn_phrases(spark, angle, phrase):
    assert one(spark, turn_phrase(F.lit(angle))) == phrase


@pytest.mark.parametrize("m,season", [(12, "winter"), (1, "winter"), (2, "winter"), (3, "spring"),
                                      (5, "spring"), (6, "summer"), (8, "summer"), (9, "autumn"),
                                      (11, "autumn")])
def test_seasons(spark, m, season):
    assert one(spark, season_of_month(F.lit(m))) == season


def test_slug_strips_tabs_and_keeps_punctuation(spark):
    got = one(spark, category_slug(F.lit("\t Crimes: Group 5: Drugs - Supply  ")))
    assert got == "crimes:-group-5:-drugs---supply"


def test_representative_points(spark):
    rows = [("Point", "[1.5, 2.5, 100.0]"),
            ("Polygon", "[[[0, 0], [2, 0], [2, 2], [0, 0]]]"),
            ("GeometryCollection", None),
            ("LineString", "[]")]
    df = spark.createDataFrame(rows, "t string, c string")
    got = [r["p"] for r in df.select(representative_point(F.col("t"), F.col("c")).alias("p"))
           .collect()]
    assert (got[0]["lon"], got[0]["lat"]) == (1.5, 2.5)
    # The closing vertex counts again: mean of (0,0), (2,0), (2,2), (0,0).
    assert (got[1]["lon"], got[1]["lat"]) == (1.0, 0.5)
    assert got[2] is None and got[3] is None


def test_street_labels(spark):
    df = spark.createDataFrame(
        [(["High Street", "B1"], ["primary"]), (None, ["footway"]), (None, ["residential"])],
        "name array<string>, highway array<string>")
    got = [r[0] for r in df.select(street_label(F.col("name"), F.col("highway"))).collect()]
    assert got == ["High Street", "a footpath", "an unnamed road"]
