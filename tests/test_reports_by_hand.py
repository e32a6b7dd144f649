"""Reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from vigilmap.operators import features as fx
from vigilmap.operators import reports, scoring


def test_season_calendar(spark):
    detail = spark.createDataFrame(
        [("c", 2024, "winter", 0.2), ("c", 2024, "winter", 0.4), ("c", 2024, "summer", None), ("c", 2025, "autumn", 0.7),
         ("c", 2026, None, 0.9)], "city string, year int, season string, tvs double")
    found = {r["year"]: tuple(r)[2:] for r in scoring.season_calendar(detail).collect()}
    assert found == {2024: (pytest.approx(0.3), None, None, None), 2025: (None, None, None, 0.7)}


def test_trend_and_forecast(spark):
    yearly = spark.createDataFrame([("up", 2020, 0.2), ("up", 2021, 0.3), ("up", 2022, 0.4), ("top", 2020, 0.5),
                                    ("top", 2021, 0.9), ("once", 2020, 0.5)], "city string, year int, mean_tvs double")
    fit = scoring.trend_fit(yearly)
    up = fit.filter("city = 'up'").first()
    assert (up["slope"], up["r2"], up["direction"], up["weak"]) == (pytest.approx(0.1), pytest.approx(1), "rising", False)
    ahead = {(r["city"], r["year"]): round(r["forecast_tvs"], 9) for r in scoring.score_forecast(yearly, fit).collect()}
    assert ahead == {("up", 2023): 0.5, ("up", 2024): 0.6, ("up", 2025): 0.7,
                     ("top", 2022): 1.0, ("top", 2023): 1.0, ("top", 2024): 1.0}


def test_density_grid_takes_one_city_year_and_season(spark):
    incidents = spark.createDataFrame(
        [("a", 2024, "winter", 0.0005, 0.0005), ("a", 2024, "winter", 0.0015, 0.0005), ("a", 2024, "winter", 0.0, 0.003),
         ("a", 2024, "summer", 0.0, 0.0), ("a", 2023, "winter", 0.0, 0.0), ("b", 2024, "winter", 0.0, 0.0)],
        "city string, year int, season string, latitude double, longitude double")
    boxes = spark.createDataFrame([(c, 0.0, 0.0, 1e-9, 1.0) for c in "ab"],
                                  "city string, min_lat double, min_lon double, max_lat double, max_lon double")
    grid = reports.incident_density_grid(incidents, boxes, "a", 2024, "winter")
    # 250 m cells: 0.003 degrees of longitude are 334 m.
    found = {(r["city"], r["cell_x"], r["cell_y"]): (r["incidents"], round(r["centre_lat"], 9)) for r in grid.collect()}
    assert found == {("a", 0, 0): (2, 0.001), ("a", 1, 0): (1, 0.0)}
    assert reports.incident_density_grid(incidents, boxes).agg({"incidents": "sum"}).first()[0] == 6


def test_boundaries_keep_their_shape_and_get_scores(spark):
    boundaries = spark.createDataFrame([(" north TOWN", ("Polygon", "[[1]]")), ("Elsewhere", ("Polygon", "[[2]]"))],
                                       "city string, geometry struct<type string, coordinates string>")
    ranking = spark.createDataFrame([("northtown", 0.7)], "city string, city_level_tvs double")
    cities = spark.createDataFrame([("northtown", "North Town")], "city string, display_name string")
    found = {r["coordinates"]: (r["city"], r["city_level_tvs"]) for r in
             reports.boundary_scores(boundaries, ranking, cities).collect()}
    assert found == {"[[1]]": (" north TOWN", 0.7), "[[2]]": ("Elsewhere", None)}


def test_sample_is_the_same_whatever_the_partitions(spark):
    rows = spark.range(1000).selectExpr("'c' as city", "cast(id as string) as zone_code", "2024 as year", "1 as month_number")
    first = {r["zone_code"] for r in fx.sample_rows(rows, 50).collect()}
    assert len(first) == 50 and first == {r["zone_code"] for r in fx.sample_rows(rows.repartition(7), 50).collect()}
    assert first != {r["zone_code"] for r in fx.sample_rows(rows, 50, seed=1).collect()}
    assert fx.sample_rows(rows.limit(3), 50).count() == 3
