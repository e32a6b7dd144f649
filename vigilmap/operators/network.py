"""Walking street networks as node and edge tables, with risk and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmap.functions.geo import bearing_deg, compass_point
from vigilmap.functions.text import street_label
from vigilmap.operators.cleaning import in_box
from vigilmap.operators.spatial import knn

DEFAULT_PENALTY = 100.0

EDGE_KEY = ["city", "src", "dst", "edge_key"]


def node_table(nodes: DataFrame) -> DataFrame:
    """Nodes with latitude/longitude names (y is latitude, x longitude)."""
    return nodes.select("node_id", "city", F.col("y").alias("lat"), F.col("x").alias("lon"),
                        "street_count", "highway")


def _ends(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.select("city", F.col("node_id").alias(side), F.col("y").alias(f"{side}_lat"),
                        F.col("x").alias(f"{side}_lon"))


def ingest_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose two ends are nodes of the edge's own city, with end positions."""
    e = edges.select("city", F.col("u").alias("src"), F.col("v").alias("dst"),
                     F.col("key").alias("edge_key"), "length", "name", "highway", "oneway")
    return (e.join(_ends(nodes, "src"), ["city", "src"])
            .join(_ends(nodes, "dst"), ["city", "dst"])
            .select("city", "src", "dst", "edge_key", "length", "name", "highway", "oneway",
                    "src_lat", "src_lon", "dst_lat", "dst_lon"))


def dropped_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges rejected because an end is not a node of the same city."""
    ids = nodes.select("city", F.col("node_id").alias("_n"))
    u_ok = edges.join(ids.withColumnRenamed("_n", "u"), ["city", "u"], "left_semi")
    both = u_ok.join(ids.withColumnRenamed("_n", "v"), ["city", "v"], "left_semi")
    return edges.join(both.select("city", "u", "v", "key"), ["city", "u", "v", "key"], "left_anti")


def clip_nodes(nodes: DataFrame, cities: DataFrame) -> DataFrame:
    """Nodes inside their city's box (inclusive)."""
    box = cities.select("city", "min_lat", "min_lon", "max_lat", "max_lon")
    return (nodes.join(box, "city").filter(in_box(F.col("y"), F.col("x")))
            .select(*nodes.columns))


def clip_network(nodes: DataFrame, edges: DataFrame, cities: DataFrame) -> DataFrame:
    """Edges whose two ends are kept (in-box) nodes of their city."""
    kept = clip_nodes(nodes, cities).select("city", "node_id")
    return (edges.join(kept.withColumnRenamed("node_id", "u"), ["city", "u"], "left_semi")
            .join(kept.withColumnRenamed("node_id", "v"), ["city", "v"], "left_semi")
            .select("city", F.col("u").alias("src"), F.col("v").alias("dst"),
                    F.col("key").alias("edge_key"), "length", "oneway"))


def edge_labels(edges: DataFrame) -> DataFrame:
    """Street label of every edge, as used in directions."""
    return edges.select(*EDGE_KEY, street_label(F.col("name"), F.col("highway")).alias("label"))


def edge_bearings(edges: DataFrame) -> DataFrame:
    """Initial bearing and compass point of every edge."""
    b = bearing_deg("src_lat", "src_lon", "dst_lat", "dst_lon")
    return edges.select(*EDGE_KEY, b.alias("bearing")).withColumn(
        "compass", compass_point(F.col("bearing")))


def zone_risk(centres: DataFrame, detail: DataFrame) -> DataFrame:
    """Zone centres with the zone's unweighted mean row score over all months."""
    risk = (detail.filter(F.col("tvs").isNotNull() & F.col("zone_code").isNotNull())
            .groupBy("city", "zone_code").agg(F.avg("tvs").alias("avg_tvs")))
    return centres.join(risk, ["city", "zone_code"]).select(
        "city", "zone_code", "centre_lat", "centre_lon", "avg_tvs")


def node_risk(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Every node of a scored city with its nearest zone centre's score
    (distance ties to the smallest zone code)."""
    near = knn(nodes, zones, by=["city"], point_key="node_id", target_key="zone_code", k=1,
               point_lat="y", point_lon="x", target_lat="centre_lat", target_lon="centre_lon")
    return (near.join(zones.select("city", "zone_code", F.col("avg_tvs").alias("risk")),
                      ["city", "zone_code"])
            .select("city", "node_id", F.col("zone_code").alias("nearest_zone"),
                    "distance_km", "risk"))


def edge_cost(length, risk, penalty) -> F.Column:
    """Risk-weighted walking cost: L * (1 + penalty * R), L = 1 when unknown,
    R = 0 when unknown."""
    return F.coalesce(length, F.lit(1.0)) * (F.lit(1.0) + penalty * F.coalesce(risk, F.lit(0.0)))


def network_risk(edges: DataFrame, nodes_risk: DataFrame,
                 penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Edges with the mean risk of their two ends and the risk-weighted cost."""
    r = nodes_risk.select("city", "node_id", "risk")
    out = (edges.join(r.withColumnRenamed("node_id", "src").withColumnRenamed("risk", "_rs"),
                      ["city", "src"], "left")
           .join(r.withColumnRenamed("node_id", "dst").withColumnRenamed("risk", "_rd"),
                 ["city", "dst"], "left"))
    risk = (F.col("_rs") + F.col("_rd")) / 2
    return out.withColumn("risk_score", risk).withColumn(
        "risk_weighted_cost", edge_cost(F.col("length"), F.col("risk_score"), F.lit(penalty))
    ).drop("_rs", "_rd")


def network_summary(nodes: DataFrame, risk_edges: DataFrame) -> DataFrame:
    """Per city: nodes, edges, edge-risk summary and isolated nodes."""
    n = nodes.groupBy("city").agg(F.count(F.lit(1)).alias("nodes"))
    e = risk_edges.groupBy("city").agg(
        F.count(F.lit(1)).alias("edges"), F.avg("risk_score").alias("mean_risk"),
        F.min("risk_score").alias("min_risk"), F.max("risk_score").alias("max_risk"))
    ends = (risk_edges.select("city", F.col("src").alias("node_id"))
            .unionByName(risk_edges.select("city", F.col("dst").alias("node_id"))).distinct())
    iso = (nodes.select("city", "node_id").join(ends, ["city", "node_id"], "left_anti")
           .groupBy("city").agg(F.count(F.lit(1)).alias("isolated")))
    return (n.join(e, "city", "left").join(iso, "city", "left")
            .select("city", "nodes", F.coalesce("edges", F.lit(0)).alias("edges"), "mean_risk",
                    "min_risk", "max_risk", F.coalesce("isolated", F.lit(0)).alias("isolated")))


def snap_points(points: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """Nearest node (ties to the smallest id) and its distance in metres for
    every (key, city, lat, lon) point; null for a city without nodes."""
    near = knn(points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()),
               nodes, by=["city"], point_key=key, target_key="node_id", k=1,
               target_lat="y", target_lon="x")
    return points.select(key, "city").join(
        near.select(key, "node_id", (F.col("distance_km") * 1000).alias("distance_m")), key, "left")
