"""Readers for the delivered file formats, producing the raw table schemas.

* Monthly incident CSV files (``YYYY-MM/YYYY-MM-<force>-street.csv``) with
  spaced headers such as ``Crime ID`` and ``LSOA code``.
* The yearly area-totals CSV with headers such as ``FeatureCode``.
* Per-city POI GeoJSON files (``<city>_poi.geojson``), one FeatureCollection
  per file.

Columns are named from the header and selected by name.  Every file's header
is checked against the first one (``enforceSchema`` off), so a file whose
columns come in another order fails instead of silently swapping values, and
quoted values with doubled quotes and commas read as one value.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A poi_ref holds the file's number above the feature's place in it (an array
# index, which never needs more bits).
PLACE_BITS = 31


def snake(header: str) -> str:
    """Column name for a header: lower case, runs of non-alphanumerics as '_',
    and a break before an inner capital ('FeatureCode' -> 'feature_code')."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", header.strip())
    return re.sub(r"[^0-9a-z]+", "_", spaced.lower()).strip("_")


def _csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    header = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", True).option("enforceSchema", False).csv(path))
    renamed = header.select(*[F.col(f"`{c}`").alias(snake(c)) for c in header.columns])
    missing = [n for n in names if n not in renamed.columns]
    if missing:
        raise ValueError(f"files at {path} lack columns {missing}")
    return renamed


INCIDENT_CSV_COLUMNS = ["crime_id", "month", "reported_by", "falls_within", "longitude",
                        "latitude", "location", "lsoa_code", "lsoa_name", "crime_type",
                        "last_outcome_category", "context"]


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly incident files as the raw incident table.

    ``source_file`` is the file's ``YYYY-MM/<name>`` suffix (the force key in
    it names the city) and ``ingested_at`` the file's modification time."""
    df = _csv(spark, path, INCIDENT_CSV_COLUMNS)
    file_path = F.col("_metadata.file_path")
    source = F.regexp_extract(file_path, r"([^/]+/[^/]+\.csv)$", 1)
    empty = F.col("crime_id") == ""
    return df.select(
        F.when(~empty, F.col("crime_id")).alias("crime_id"), "month", "reported_by",
        "falls_within", F.col("longitude").cast("double"), F.col("latitude").cast("double"),
        "location", "lsoa_code", "lsoa_name", "crime_type", "last_outcome_category", "context",
        source.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("ingested_at"))


AREA_TOTALS_CSV_COLUMNS = ["feature_code", "feature_name", "date_code", "measurement", "units",
                           "crime_or_offence", "value"]


def read_area_totals_csv(spark: SparkSession, path: str) -> DataFrame:
    """The yearly area-totals file as the raw totals table."""
    df = _csv(spark, path, AREA_TOTALS_CSV_COLUMNS)
    return df.select(*AREA_TOTALS_CSV_COLUMNS[:-1], F.col("value").cast("double"))


# GeoJSON feature collection; coordinates are kept as their JSON text because
# their nesting depth differs by geometry type.
GEOJSON_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType())])),
    ]))),
])


def read_poi_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Per-city POI files as the raw POI table, one row per feature.

    ``poi_ref`` keeps file order: files are numbered by name (then folder) and
    features by position, so "first in the file" stays well defined.  (Each multi-line
    file is parsed by one task; convert large files to Parquet once.)"""
    raw = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(path)
    files = raw.select(F.col("_metadata.file_path").alias("_path"), "features")
    paths = sorted((r["_path"] for r in files.select("_path").distinct().collect()),
                   key=lambda p: (p.rsplit("/", 1)[-1], p))  # one row per file
    numbers = spark.createDataFrame([(n, p, p.rsplit("/", 1)[-1]) for n, p in enumerate(paths, 1)],
                                    "_file_no long, _path string, source_file string")
    files = files.join(F.broadcast(numbers), "_path")
    feats = files.select("source_file", "_file_no",
                         F.posexplode("features").alias("pos", "f"))
    return feats.select(
        (F.shiftleft(F.col("_file_no").cast("long"), PLACE_BITS) + F.col("pos"))
        .alias("poi_ref"),
        "source_file",
        F.coalesce(F.col("f.properties")["@id"], F.col("f.id")).alias("feature_id"),
        F.col("f.properties")["name"].alias("name"),
        F.col("f.properties")["tourism"].alias("tourism"),
        F.col("f.geometry").alias("geometry"))


def read_boundary_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Boundary files as the raw boundary table: one row (city, geometry) per
    feature, named by its ``city`` property."""
    raw = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(path)
    return raw.select(F.explode("features").alias("f")).select(
        F.col("f.properties")["city"].alias("city"), F.col("f.geometry").alias("geometry"))


def _graphml_rows(spark: SparkSession, path: str, tag: str) -> DataFrame:
    data = T.ArrayType(T.StructType([T.StructField("_key", T.StringType()),
                                     T.StructField("_VALUE", T.StringType())]))
    fields = [T.StructField("_id", T.StringType()), T.StructField("data", data)]
    if tag == "edge":
        fields += [T.StructField("_source", T.StringType()),
                   T.StructField("_target", T.StringType())]
    return (spark.read.format("xml").option("rowTag", tag)
            .schema(T.StructType(fields)).load(path)
            .withColumn("_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)))


def _attributes(rows: DataFrame, keys: DataFrame, kind: str) -> DataFrame:
    """Rows with a map from attribute name to its text, names from <key> elements."""
    names = keys.filter(F.col("_for") == kind).select(
        "_file", F.col("_id").alias("_key"), F.col("_attr.name").alias("_name"))
    flat = rows.select("_file", "_id", F.explode_outer("data").alias("d")).select(
        "_file", "_id", F.col("d._key").alias("_key"), F.col("d._VALUE").alias("_value"))
    named = flat.join(F.broadcast(names), ["_file", "_key"], "left")
    return named.groupBy("_file", "_id").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("_name").isNotNull(), F.struct("_name", "_value")))).alias("attrs"))


def _tag_list(text: F.Column) -> F.Column:
    """A tag written as one value or as a Python-style list "['a', 'b']"."""
    items = F.regexp_extract_all(text, F.lit(r"'([^']*)'"), 1)
    return F.when(text.isNull(), F.lit(None).cast("array<string>")).when(
        text.startswith("["), items).otherwise(F.array(text))


def read_graphml_network(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Walking networks stored as GraphML, one file per city (``<city>.graphml``),
    as the raw node and edge tables.  Attribute names come from each file's
    <key> elements; multi-valued tags written as lists become arrays."""
    keys = (spark.read.format("xml").option("rowTag", "key").load(path)
            .withColumn("_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
            .select("_file", "_id", "_for", F.struct(F.col("`_attr.name`").alias("name"))
                    .alias("_attr")))
    city = F.regexp_extract(F.col("_file"), r"^(.*)\.graphml$", 1)
    nodes = _attributes(_graphml_rows(spark, path, "node"), keys, "node").select(
        F.col("_id").cast("long").alias("node_id"), city.alias("city"),
        F.col("attrs")["y"].cast("double").alias("y"), F.col("attrs")["x"].cast("double").alias("x"),
        F.coalesce(F.col("attrs")["street_count"].cast("int"), F.lit(0)).alias("street_count"),
        F.col("attrs")["highway"].alias("highway"))
    raw_edges = _graphml_rows(spark, path, "edge")
    edges = _attributes(raw_edges.withColumn("_id", F.concat_ws(
        "|", "_source", "_target", "_id")), keys, "edge")
    parts = F.split(F.col("_id"), r"\|")
    edges = edges.select(
        parts[0].cast("long").alias("u"), parts[1].cast("long").alias("v"),
        F.coalesce(F.col("attrs")["key"], parts[2], F.lit("0")).cast("int").alias("key"),
        city.alias("city"), F.col("attrs")["length"].cast("double").alias("length"),
        _tag_list(F.col("attrs")["name"]).alias("name"),
        _tag_list(F.col("attrs")["highway"]).alias("highway"),
        (F.lower(F.col("attrs")["oneway"]) == "true").alias("oneway"))
    return nodes, edges
