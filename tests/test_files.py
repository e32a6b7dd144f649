"""Delivered file formats read back into the raw table schemas."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pandas as pd
import pytest

from vigilmap.sources import files

CSV_HEADERS = ["Crime ID", "Month", "Reported by", "Falls within", "Longitude", "Latitude",
               "Location", "LSOA code", "LSOA name", "Crime type", "Last outcome category",
               "Context"]


def test_snake_case_headers():
    assert files.snake("LSOA code") == "lsoa_code"
    assert files.snake("FeatureCode") == "feature_code"
    assert files.snake("Crime type") == "crime_type"


def test_incident_csv_reads_by_header_name(spark, small_folder):
    raw = pd.read_parquet(Path(small_folder) / "street_crimes.parquet").head(300)
    root = Path(tempfile.mkdtemp(prefix="csv-"))
    for src, grp in raw.groupby("source_file"):
        out = root / src
        out.parent.mkdir(parents=True, exist_ok=True)
        cols = list(files.INCIDENT_CSV_COLUMNS)
        frame = grp[cols].copy()
        frame.columns = CSV_HEADERS
        frame.to_csv(out, index=False)
    got = files.read_incident_csv(spark, str(root / "*" / "*.csv")).toPandas()
    key = ["source_file", "month", "crime_type", "location", "context"]
    want = raw[files.INCIDENT_CSV_COLUMNS + ["source_file"]].fillna("~")
    have = got[files.INCIDENT_CSV_COLUMNS + ["source_file"]].fillna("~")
    for frame in (want, have):
        frame["longitude"] = frame["longitude"].astype(str)
        frame["latitude"] = frame["latitude"].astype(str)
    want = want.sort_values(key + ["longitude", "latitude"]).reset_index(drop=True)
    have = have.sort_values(key + ["longitude", "latitude"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(want.astype(str), have.astype(str))


def test_poi_geojson_reads_every_feature_in_file_order(spark):
    root = Path(tempfile.mkdtemp(prefix="geo-"))
    # Made-up features for the test, including a quoted name and a null geometry.
    feats = [
        {"type": "Feature", "properties": {"@id": "node/1", "name": 'The "Quay", Old',
                                           "tourism": "museum"},
         "geometry": {"type": "Point", "coordinates": [-1.5, 52.5, 10.0]}},
        {"type": "Feature", "properties": {"@id": "way/2", "tourism": "hotel"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"@id": "node/3", "name": "Gone"}, "geometry": None},
    ]
    (root / "ashmere_poi.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": feats}, indent=2))
    (root / "brindlebury_poi.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": feats[:1]}, indent=2))
    rows = files.read_poi_geojson(spark, str(root / "*_poi.geojson")).orderBy("poi_ref").collect()
    assert [r["source_file"] for r in rows] == ["ashmere_poi.geojson"] * 3 + [
        "brindlebury_poi.geojson"]
    assert [r["feature_id"] for r in rows] == ["node/1", "way/2", "node/3", "node/1"]
    assert rows[0]["name"] == 'The "Quay", Old' and rows[1]["name"] is None
    assert json.loads(rows[0]["geometry"]["coordinates"]) == [-1.5, 52.5, 10.0]
    assert json.loads(rows[1]["geometry"]["coordinates"]) == [[[0, 0], [1, 0], [1, 1], [0, 0]]]
    assert rows[2]["geometry"] is None
    assert len({r["poi_ref"] for r in rows}) == 4


def test_pois_of_files_with_one_name_have_their_own_numbers(spark, tmp_path):
    # Made-up deliveries: the same file name in two folders.
    feature = {"type": "Feature", "properties": {"@id": "node/1"}, "geometry": None}
    for folder in ("north of town", "south"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a_poi.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [feature] * 2}))
    rows = files.read_poi_geojson(spark, str(tmp_path / "*" / "*_poi.geojson")).collect()
    assert len({r["poi_ref"] for r in rows}) == 4 and {r["source_file"] for r in rows} == {"a_poi.geojson"}


def test_reordered_header_is_an_error(spark):
    root = Path(tempfile.mkdtemp(prefix="order-"))
    cols = ["FeatureCode", "FeatureName", "DateCode", "Measurement", "Units",
            "Crime or Offence", "Value"]
    (root / "a.csv").write_text(",".join(cols) + "\nS1,Dunmoray,2023/2024,Count,Crimes,X,1\n")
    (root / "b.csv").write_text(",".join(reversed(cols)) + "\n2,X,Crimes,Count,2023/2024,Dunmoray,S1\n")
    with pytest.raises(Exception):
        files.read_area_totals_csv(spark, str(root / "*.csv")).collect()


def test_missing_header_is_an_error(spark):
    root = Path(tempfile.mkdtemp(prefix="bad-"))
    (root / "x.csv").write_text("FeatureCode,Value\nA,1\n")
    with pytest.raises(ValueError):
        files.read_area_totals_csv(spark, str(root / "x.csv"))


def test_graphml_network_round_trip(spark):
    root = Path(tempfile.mkdtemp(prefix="graphml-"))
    # A made-up three-node network for the test.
    (root / "ashmere.graphml").write_text("""<?xml version="1.0" encoding="utf-8"?>
<graphml xmlns="http://graphml.graphdrawing.org/xmlns">
  <key id="d3" for="node" attr.name="y" attr.type="string"/>
  <key id="d4" for="node" attr.name="x" attr.type="string"/>
  <key id="d5" for="node" attr.name="street_count" attr.type="string"/>
  <key id="d9" for="edge" attr.name="length" attr.type="string"/>
  <key id="d10" for="edge" attr.name="name" attr.type="string"/>
  <key id="d11" for="edge" attr.name="highway" attr.type="string"/>
  <key id="d12" for="edge" attr.name="oneway" attr.type="string"/>
  <graph edgedefault="directed">
    <node id="1"><data key="d3">53.1</data><data key="d4">-1.4</data><data key="d5">2</data></node>
    <node id="2"><data key="d3">53.2</data><data key="d4">-1.5</data><data key="d5">1</data></node>
    <node id="3"><data key="d3">53.3</data><data key="d4">-1.6</data></node>
    <edge source="1" target="2" id="0"><data key="d9">12.5</data>
      <data key="d10">['High Street', 'B1']</data><data key="d11">primary</data>
      <data key="d12">False</data></edge>
    <edge source="1" target="2" id="1"><data key="d11">['footway', 'path']</data>
      <data key="d12">True</data></edge>
  </graph>
</graphml>""")
    nodes, edges = files.read_graphml_network(spark, str(root / "*.graphml"))
    n = {r["node_id"]: r for r in nodes.collect()}
    assert set(n) == {1, 2, 3} and n[1]["y"] == 53.1 and n[3]["street_count"] == 0
    assert all(r["city"] == "ashmere" for r in n.values())
    e = {(r["u"], r["v"], r["key"]): r for r in edges.collect()}
    assert e[(1, 2, 0)]["name"] == ["High Street", "B1"] and e[(1, 2, 0)]["length"] == 12.5
    assert e[(1, 2, 0)]["highway"] == ["primary"] and e[(1, 2, 0)]["oneway"] is False
    assert e[(1, 2, 1)]["highway"] == ["footway", "path"] and e[(1, 2, 1)]["name"] is None
    assert e[(1, 2, 1)]["oneway"] is True


def test_geojson_lines_round_trip(spark):
    from vigilmap.sources.sinks import write_geojson_lines
    # Made-up boundary rows for the test.
    df = spark.createDataFrame(
        [("Ashmere", "Polygon", "[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]", 0.5, "high"),
         ("Nowhere", "Polygon", "[[[2.0, 2.0], [3.0, 2.0], [2.0, 2.0]]]", None, None)],
        "city string, geometry_type string, coordinates string, city_level_tvs double, "
        "score_band string")
    out = tempfile.mkdtemp(prefix="geojson-") + "/features"
    write_geojson_lines(df, out, "geometry_type", "coordinates",
                        ["city", "city_level_tvs", "score_band"])
    lines = [json.loads(r[0]) for r in spark.read.text(out).collect()]
    by_city = {f["properties"]["city"]: f for f in lines}
    assert by_city["Ashmere"]["geometry"]["type"] == "Polygon"
    assert by_city["Ashmere"]["geometry"]["coordinates"][0][2] == [1.0, 1.0]
    assert by_city["Ashmere"]["properties"]["city_level_tvs"] == 0.5
    assert by_city["Nowhere"]["type"] == "Feature"
