"""Written tables and joins on small made-up rows."""

from __future__ import annotations

import glob
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilmap.operators import reports, scoring, zones
from vigilmap.sources.sinks import read_partitioned, write_partitioned


def test_a_large_city_is_written_by_several_tasks(spark):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        path = tempfile.mkdtemp(prefix="write-") + "/t"
        write_partitioned(spark.range(200_000, numPartitions=8).select("id", F.lit("a").alias("city")), path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(f"{path}/city=a/*.parquet")) > 1


def test_incidents_of_a_zone_with_two_names_keep_their_number(spark):
    incidents = spark.createDataFrame(
        [("a", "Z", name, 2024, 1, "winter", "theft", 0.5) for name in ("North", "North", "South", None)],
        "city string, zone_code string, zone_name string, year int, month_number int, season string, "
        "category string, distance_to_nearest_poi_km double")
    labelled = zones.incidents_labelled(incidents, zones.zone_month_features(incidents))
    assert sorted(r.zone_month_count for r in labelled.collect()) == [1, 1, 2, 2]


def test_zone_months_read_their_incidents_once(spark):
    rows = [("a", "Z", "North", 2024, 1, "winter", c, d)
            for c, d in [("theft", 0.5), ("drugs", None), ("theft", 1.0), ("drugs", 0.3), (None, 0.2)]]
    read = spark.sparkContext.accumulator(0)
    incidents = spark.createDataFrame(
        rows, "city string, zone_code string, zone_name string, year int, month_number int, season string, "
        "category string, distance_to_nearest_poi_km double")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = zones.zone_month_features(incidents.mapInArrow(counted, incidents.schema))
    assert tuple(table.select("city", "crime_count", "most_common_category").first()) == ("a", 4, "drugs")
    assert table.first().avg_distance_to_poi_km == pytest.approx(0.5)
    assert read.value == len(rows)


def test_extremes_leave_out_cities_without_score(spark):
    ranking = spark.createDataFrame([("a", None), ("b", 3.0), ("c", 1.0)], "city string, city_level_tvs double")
    assert tuple(scoring.score_extremes(ranking).first()) == (3, "b", 3.0, "c", 1.0)


def test_broken_lookups_stop_scoring(spark, tiny_folder):
    read = lambda t: spark.read.parquet(f"{tiny_folder}/{t}.parquet")
    footfall = read("footfall")
    reports.assert_lookups_valid(read("city_profile"), footfall, read("severity_weights"))
    with pytest.raises(ValueError, match="repeat|duplicate|footfall"):
        reports.assert_lookups_valid(read("city_profile"), footfall.unionByName(footfall), read("severity_weights"))


def test_some_cities_are_read_without_opening_the_files_of_others(spark, tmp_path):
    path = str(tmp_path / "t")
    write_partitioned(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "city string, n int"), path)
    for file in glob.glob(f"{path}/city=b/*.parquet"):
        with open(file, "wb") as broken:
            broken.write(b"not a table")
    for checksum in glob.glob(f"{path}/city=b/.*.crc"):
        with open(checksum, "wb") as broken:
            broken.write(b"")
    assert sorted(r["n"] for r in read_partitioned(spark.newSession(), path, ["a", "c"]).collect()) == [1, 3]


def test_profile_of_values(spark, monkeypatch):
    monkeypatch.setattr(zones, "STEPS", 4)  # many rounds of narrowing
    values = np.random.default_rng(6).lognormal(size=500).round(2).tolist()
    groups = {"many": values + values[:100], "two": [1.0, 4.0], "one": [0.3], "same": [2.0] * 7, "wide": [-1e300, 0.0, 1e-300, 5.0]}
    rows = [(city, v) for city, of_city in groups.items() for v in of_city] + [("many", None), ("none", None)]
    found = {r["city"]: r for r in zones.numeric_profile(spark.createDataFrame(rows, "city string, v double"), "v", ["city"]).collect()}
    assert set(found) == set(groups)
    for city, of_city in groups.items():
        r = found[city]
        assert (r["n"], r["min"], r["max"]) == (len(of_city), min(of_city), max(of_city))
        assert [r["q25"], r["median"], r["q75"]] == pytest.approx(np.quantile(of_city, [0.25, 0.5, 0.75]).tolist())
        if city != "wide":
            assert r["mean"] == pytest.approx(statistics.fmean(of_city))
            assert r["stddev"] == (pytest.approx(statistics.stdev(of_city)) if len(of_city) > 1 else None)


def test_landmark_features_do_not_depend_on_how_pairs_are_dealt(spark, monkeypatch):
    pois = spark.createDataFrame([("a", i, f"poi {i}", 50 + i * 0.004, 0.0) for i in range(20)] + [("a", 99, "poi 3", 51.0, 0.0)],
                                 "city string, poi_ref long, name string, lat double, lon double")
    asked = spark.createDataFrame([(1, "a", "poi 3"), (2, "a", "poi 9"), (3, "a", "nowhere"), (4, "b", "poi 3"), (5, "a", None)],
                                  "scenario_id long, city string, landmark string")
    features = lambda: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                              for r in zones.landmark_features(asked, pois).collect())
    together = features()
    monkeypatch.setattr(zones, "PAIRS_PER_TASK", 5)
    assert features() == together
    # 0.004 degrees are 445 m: one neighbour on each side within 500 m, two within 1 km.
    assert [(r[0], r[1], r[4], r[5]) for r in together] == [(1, True, 2, 4), (2, True, 2, 4), (3, False, None, None), (4, False, None, None)]
