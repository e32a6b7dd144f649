"""Records that cleaning rejects, each with the first rule it fails."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.functions.geometry import representative_point
from vigilmap.operators.cleaning import in_box, poi_city, tag_incidents
from vigilmap.operators.network import dropped_edges

# Rules of each feed, in the order they apply.
FEED_RULES = {"incidents": ["unknown_city", "no_coordinates", "outside_box", "no_zone"],
              "pois": ["unknown_city", "no_position", "outside_box"],
              "edges": ["unknown_end"]}


def rejected_incidents(crimes: DataFrame, cities: DataFrame) -> DataFrame:
    """Rejected incidents with all their columns, ``city`` and ``reason``."""
    reason = F.create_map(*[F.lit(v) for pair in zip(["read", "has_coordinates", "in_box", "has_zone"],
                                                    FEED_RULES["incidents"]) for v in pair])
    return (tag_incidents(crimes, cities).filter(F.col("failed_rule").isNotNull())
            .withColumn("reason", F.element_at(reason, F.col("failed_rule"))).drop("failed_rule"))


def rejected_pois(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Rejected POIs with all their columns, ``city`` and ``reason``.  A type
    that visitors have no use for is no fault."""
    boxes = cities.select("city", "min_lat", "min_lon", "max_lat", "max_lon")
    point = representative_point(F.col("geometry.type"), F.col("geometry.coordinates"))
    lat, lon = F.col("_point.lat"), F.col("_point.lon")
    reason = (F.when(F.col("min_lat").isNull(), "unknown_city")
              .when(lat.isNull() | lon.isNull(), "no_position")
              .when(~in_box(lat, lon), "outside_box"))
    return (features.withColumn("city", poi_city(F.col("source_file"))).withColumn("_point", point)
            .join(boxes, "city", "left").withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*features.columns, F.when(F.col("reason") != "unknown_city", F.col("city")).alias("city"),
                    "reason"))


def rejected_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Rejected street edges with all their columns and ``reason``."""
    return dropped_edges(nodes, edges).select(*edges.columns, F.lit("unknown_end").alias("reason"))


def rejection_list(incidents: DataFrame, pois: DataFrame, edges: DataFrame) -> DataFrame:
    """The rejected records of all feeds: feed, city, record_id and reason."""
    feeds = [("incidents", incidents, F.col("crime_id")), ("pois", pois, F.col("feature_id")),
             ("edges", edges, F.concat_ws("/", "u", "v", "key"))]
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(feed).alias("feed"), "city", record.cast("string").alias("record_id"), "reason")
        for feed, df, record in feeds])


def rule_counts(rejected: DataFrame, received: dict[str, int]) -> DataFrame:
    """Rows before and after every rule of every feed, given how many rows each
    feed delivered."""
    found = {(r["feed"], r["reason"]): r["count"] for r in rejected.groupBy("feed", "reason").count().collect()}
    rows = []
    for feed, rules in FEED_RULES.items():
        left = received[feed]
        for step, rule in enumerate(rules, 1):
            failed = found.get((feed, rule), 0)
            rows.append((feed, step, rule, left, left - failed))
            left -= failed
    return rejected.sparkSession.createDataFrame(
        rows, "feed string, step int, rule string, rows_before long, rows_after long")
