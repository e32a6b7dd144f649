"""Tables partitioned by city, and line-delimited GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str] | None = "city",
                      fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a table, partitioned by city so later reads prune by city.

    Rows are brought together by the partition column first, so a city gets a
    few files instead of one per task; a large city is split among tasks."""
    cols = [partition_by] if isinstance(partition_by, str) else (partition_by or [])
    out = df.hint("rebalance", *cols) if cols else df
    w = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("escape", '"')
    if cols:
        w = w.partitionBy(*cols)
    w.save(path)


def read_partitioned(spark: SparkSession, path: str, cities: list[str] | None = None) -> DataFrame:
    """A table written by city, all of it or only some cities; the files of the
    others are not opened."""
    table = spark.read.parquet(path)
    return table if cities is None else table.filter(F.col("city").isin(cities))


def geojson_feature(geometry_type, coordinates, properties: list[str]):
    """A GeoJSON Feature as one line of JSON text.

    ``coordinates`` is already GeoJSON text, so it is spliced in verbatim;
    properties are serialised by ``to_json``."""
    props = F.to_json(F.struct(*[F.col(p) for p in properties]))
    type_json = F.regexp_replace(F.to_json(F.struct(F.col(geometry_type).alias("t"))),
                                 r'^\{"t":|\}$', "")
    return F.concat(F.lit('{"type":"Feature","geometry":{"type":'), type_json,
                    F.lit(',"coordinates":'), F.col(coordinates),
                    F.lit('},"properties":'), props, F.lit("}"))


def write_geojson_lines(df: DataFrame, path: str, geometry_type: str, coordinates: str,
                        properties: list[str], mode: str = "errorifexists") -> None:
    """Write one GeoJSON feature per line (newline-delimited GeoJSON)."""
    (df.select(geojson_feature(geometry_type, coordinates, properties).alias("value"))
       .write.mode(mode).text(path))
