"""Queries over the walking street network, batch routes and navigation."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilmap.operators import navigation as nav
from vigilmap.operators import network as net
from vigilmap.operators import routing, spatial
from vigilmap.operators.cleaning import named_attraction_rows
from vigilmap.plans.context import Stages
from vigilmap.session import work_root

SIDES = ["start", "end"]


class NetworkStages(Stages):
    """Stages of the risk-annotated network and of the routes over it."""

    @cached_property
    def nodes(self) -> DataFrame:
        return self.raw.street_nodes

    @cached_property
    def edges(self) -> DataFrame:
        return net.ingest_edges(self.nodes, self.raw.street_edges)

    @cached_property
    def zone_risk(self) -> DataFrame:
        # Saved, as the search for each node's nearest zone reads it at every level.
        work_root(self.spark)
        return net.zone_risk(self.centres, self.score_detail).checkpoint()

    @cached_property
    def node_risk(self) -> DataFrame:
        return net.node_risk(self.nodes, self.zone_risk)

    @cached_property
    def risk_edges(self) -> DataFrame:
        return net.network_risk(self.edges, self.node_risk).checkpoint()

    @cached_property
    def labels(self) -> DataFrame:
        return net.edge_labels(self.edges)

    @cached_property
    def attractions(self) -> DataFrame:
        return named_attraction_rows(self.pois)

    @cached_property
    def neighbour_pairs(self) -> DataFrame:
        return attraction_pairs(self.attractions)

    @cached_property
    def resolution(self) -> DataFrame:
        # Saved, as both ends of a route and its status read it.
        work_root(self.spark)
        return resolve_landmarks(self.raw.route_requests, self.pois).checkpoint()

    @cached_property
    def landmark_routes(self) -> DataFrame:
        return plan_landmark_routes(self).checkpoint()

    @cached_property
    def segments(self) -> DataFrame:
        """Segments of every navigated (safest) landmark route."""
        r = self.landmark_routes.filter(F.size("path") >= 2).select(
            F.col("request_id").alias("rid"), "path", "edge_keys")
        city_of = self.raw.route_requests.select(F.col("request_id").alias("rid"), "city")
        steps = routing.travelled_edges(r, self.risk_edges, city_of)
        return nav.route_segments(steps, self.labels, self.nodes).checkpoint()

    @cached_property
    def cumulative(self) -> DataFrame:
        return nav.cumulative_distance(self.segments)

    @cached_property
    def bands(self) -> DataFrame:
        return nav.risk_bands(self.segments)

    @cached_property
    def runs(self) -> DataFrame:
        return nav.street_runs(self.segments)

    @cached_property
    def directions(self) -> DataFrame:
        dest = (self.landmark_routes.select(F.col("request_id").alias("rid"), "end_poi_ref")
                .join(self.pois.select(F.col("poi_ref").alias("end_poi_ref"),
                                       F.col("name").alias("destination")), "end_poi_ref", "left")
                .select("rid", "destination"))
        return nav.directions(self.runs, dest)


def attraction_pairs(attractions: DataFrame, k: int = 3) -> DataFrame:
    """Each attraction's k nearest other attractions, every unordered pair once.

    from_poi_ref is the smallest member of the pair that lists the other."""
    targets = attractions.select("city", F.col("poi_ref").alias("_t"), "lat", "lon")
    near = spatial.knn(attractions, targets, by=["city"], point_key="poi_ref",
                       target_key="_t", k=k, exclude_self=True)
    lo, hi = F.least("poi_ref", "_t"), F.greatest("poi_ref", "_t")
    pairs = (near.groupBy("city", lo.alias("_a"), hi.alias("_b"))
             .agg(F.min("poi_ref").alias("from_poi_ref"), F.min("distance_km").alias("distance_km")))
    to = F.when(F.col("from_poi_ref") == F.col("_a"), F.col("_b")).otherwise(F.col("_a"))
    return pairs.select("city", "from_poi_ref", to.alias("to_poi_ref"), "distance_km")


def _grams(text: F.Column, size: F.Column) -> F.Column:
    """Distinct substrings of the given size (all of them, in order)."""
    n = F.length(text) - size + 1
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                        lambda i: F.substring(text, i, size)))


def landmark_candidates(texts: DataFrame, pois: DataFrame, max_gram: int = 3) -> DataFrame:
    """(city, text, poi) pairs where the POI name contains the text, after
    lower-casing both.

    Instead of testing every text against every name of its city, names are
    indexed by their substrings of length 1 to ``max_gram``; each text is
    joined only with the names that hold its rarest substring of length
    min(len, max_gram) (any substring of the text must occur in a matching
    name), and the literal containment test runs on those candidates."""
    named = (pois.filter(F.col("name").isNotNull())
             .select("city", "poi_ref", "name", "lat", "lon",
                     F.lower("name").alias("_lname")))
    index = named.select("city", "poi_ref", F.explode(F.array_distinct(F.flatten(F.array(
        *[_grams(F.col("_lname"), F.lit(g)) for g in range(1, max_gram + 1)])))).alias("gram"))
    index = index.filter(F.length("gram") >= 1)
    freq = index.groupBy("city", "gram").agg(F.count(F.lit(1)).alias("_freq"))
    t = texts.withColumn("_ltext", F.lower("text"))
    size = F.least(F.length("_ltext"), F.lit(max_gram))
    nonempty = t.filter(F.length("_ltext") > 0)
    text_grams = nonempty.select("city", "text", "_ltext",
                                 F.explode(_grams(F.col("_ltext"), size)).alias("gram"))
    rarest = (text_grams.join(freq, ["city", "gram"])
              .groupBy("city", "text", "_ltext")
              .agg(F.min_by("gram", F.struct("_freq", "gram")).alias("gram")))
    probed = (rarest.join(index, ["city", "gram"])
              .join(named, ["city", "poi_ref"])
              .filter(F.col("_lname").contains(F.col("_ltext"))))
    # An empty text is contained in every name of its city.
    empty = t.filter(F.length("_ltext") == 0).select("city", "text").join(named, "city")
    cols = ["city", "text", "poi_ref", "name", "lat", "lon"]
    return probed.select(*cols).unionByName(empty.select(*cols))


def resolve_landmarks(requests: DataFrame, pois: DataFrame) -> DataFrame:
    """Typed landmark text of each named request side resolved to a POI.

    A candidate is a POI of the request's city whose lower-cased name contains
    the lower-cased text (untrimmed) literally; the smallest poi_ref wins.
    The search runs once per distinct (city, text)."""
    named = requests.filter(F.col("start_name").isNotNull() | F.col("end_name").isNotNull())
    sides = named.select("request_id", "city", F.explode(F.array(
        F.struct(F.lit("start").alias("side"), F.col("start_name").alias("text")),
        F.struct(F.lit("end").alias("side"), F.col("end_name").alias("text")))).alias("s")
    ).select("request_id", "city", "s.side", "s.text")
    texts = sides.select("city", "text").distinct().filter(F.col("text").isNotNull())
    cands = (landmark_candidates(texts, pois)
             .groupBy("city", "text")
             .agg(F.count(F.lit(1)).alias("matches"),
                  F.min(F.struct("poi_ref", "name", "lat", "lon")).alias("_p")))
    out = sides.join(cands, ["city", "text"], "left")
    return out.select(
        "request_id", "side", "text", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.when(F.col("_p").isNotNull(), "found").otherwise("not_found").alias("status"),
        F.col("_p.poi_ref").alias("poi_ref"), F.col("_p.name").alias("name"),
        F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"), "city")


def _pair_routes(s: NetworkStages, pairs: DataFrame, kinds: list[str]) -> DataFrame:
    """Route (key, city, penalty, start lat/lon, end lat/lon) pairs for the given
    kinds.  Returns key, kind, status, weight, path, edge_keys, km, risk."""
    pts = (pairs.select("city", F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"))
           .unionByName(pairs.select("city", F.col("e_lat").alias("lat"), F.col("e_lon").alias("lon")))
           .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .distinct().withColumn("_pt", F.struct("city", "lat", "lon")))
    snapped = net.snap_points(pts, s.nodes, "_pt").select("_pt", "node_id")
    def snap(prefix: str, name: str) -> DataFrame:
        return snapped.select(F.col("_pt").alias(f"_{prefix}pt"), F.col("node_id").alias(name))
    req = (pairs.withColumn("_spt", F.struct("city", F.col("s_lat").alias("lat"),
                                             F.col("s_lon").alias("lon")))
           .withColumn("_ept", F.struct("city", F.col("e_lat").alias("lat"),
                                        F.col("e_lon").alias("lon")))
           .join(snap("s", "source"), "_spt", "left").join(snap("e", "target"), "_ept", "left"))
    kind_col = F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind")
    req = req.select("key", "city", "penalty", "source", "target", kind_col)
    req = req.withColumn("rid", F.col("key") * len(kinds)
                         + F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind")) - 1)
    # Searched once, then read by the step, metric and result joins.
    routes = routing.route(req.select("rid", "city", "kind", "penalty", "source", "target"),
                           s.risk_edges).checkpoint()
    steps = routing.travelled_edges(routes, s.risk_edges, req.select("rid", "city"))
    metrics = routing.route_metrics(routes, steps)
    return (req.select("rid", "key", "kind").join(routes, "rid").join(metrics, "rid", "left")
            .select("key", "kind", "status", "weight", "path", "edge_keys", "km", "risk"))


def _short_safe(routes: DataFrame) -> DataFrame:
    """Side by side shortest and safest results per key."""
    sh = routes.filter(F.col("kind") == "shortest").select(
        "key", "status", F.col("km").alias("short_km"), F.col("risk").alias("short_risk"),
        F.col("weight").alias("short_weight"), F.col("path").alias("_short_path"))
    sa = routes.filter(F.col("kind") == "safest").select(
        "key", F.col("km").alias("safe_km"), F.col("risk").alias("safe_risk"),
        F.col("weight").alias("safe_weight"), F.col("path").alias("path"), "edge_keys")
    return sh.join(sa, "key")


def plan_landmark_routes(s: NetworkStages) -> DataFrame:
    """Safest and shortest routes between the resolved landmarks of every
    named request, with a status per request."""
    req = s.raw.route_requests.filter(F.col("start_name").isNotNull()
                                      | F.col("end_name").isNotNull())
    res = s.resolution
    st = res.filter(F.col("side") == "start").select(
        "request_id", F.col("poi_ref").alias("start_poi_ref"), F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"))
    en = res.filter(F.col("side") == "end").select(
        "request_id", F.col("poi_ref").alias("end_poi_ref"), F.col("lat").alias("e_lat"),
        F.col("lon").alias("e_lon"))
    df = req.select("request_id", "city", "start_name", "end_name", "risk_penalty") \
        .join(st, "request_id", "left").join(en, "request_id", "left")
    pre = (F.when(F.col("start_name").eqNullSafe(F.col("end_name")), F.lit("same_name"))
           .when(F.col("start_poi_ref").isNull(), F.lit("start_not_found"))
           .when(F.col("end_poi_ref").isNull(), F.lit("end_not_found")))
    df = df.withColumn("_pre", pre)
    pairs = df.filter(F.col("_pre").isNull()).select(
        F.col("request_id").alias("key"), "city", F.col("risk_penalty").alias("penalty"),
        "s_lat", "s_lon", "e_lat", "e_lon")
    routed = _short_safe(_pair_routes(s, pairs, ["shortest", "safest"]))
    out = df.join(routed.withColumnRenamed("key", "request_id"), "request_id", "left")
    return out.select(
        "request_id", F.coalesce("_pre", "status").alias("status"),
        "start_poi_ref", "end_poi_ref", "short_km", "safe_km", "short_risk", "safe_risk",
        "short_weight", "safe_weight", "path", "edge_keys")


# ---------------------------------------------------------------- queries


def ingest_street_network(spark: SparkSession, folder: str) -> DataFrame:
    """Validated edge table (ends must be nodes of the same city)."""
    return NetworkStages(spark, folder).edges


def clip_network(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the network cut to each city's bounding box."""
    s = NetworkStages(spark, folder)
    return net.clip_network(s.nodes, s.raw.street_edges, s.cities)


def edge_street_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Street label of every walking edge."""
    return NetworkStages(spark, folder).labels


def edge_bearings(spark: SparkSession, folder: str) -> DataFrame:
    """Initial bearing and compass point of every walking edge."""
    return net.edge_bearings(NetworkStages(spark, folder).edges)


def zone_risk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Zone centres with their mean row score."""
    return NetworkStages(spark, folder).zone_risk


def node_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every node with its nearest zone centre's score."""
    return NetworkStages(spark, folder).node_risk


def network_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Edges with risk and risk-weighted walking cost."""
    return NetworkStages(spark, folder).risk_edges.select(
        "city", "src", "dst", "edge_key", "length", "risk_score", "risk_weighted_cost")


def network_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes, edges, edge risk and isolated nodes per city."""
    s = NetworkStages(spark, folder)
    return net.network_summary(s.nodes, s.risk_edges)


def snap_route_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest node to both ends of every coordinate request."""
    s = NetworkStages(spark, folder)
    req = s.raw.route_requests.filter(
        F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull()
        & F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull())
    pts = req.select("request_id", "city", F.explode(F.array(
        F.struct(F.lit("start").alias("side"), F.col("start_lat").alias("lat"),
                 F.col("start_lon").alias("lon")),
        F.struct(F.lit("end").alias("side"), F.col("end_lat").alias("lat"),
                 F.col("end_lon").alias("lon")))).alias("p")).select(
        "request_id", "city", "p.side", "p.lat", "p.lon")
    pts = pts.withColumn("_k", F.struct("request_id", "side"))
    snapped = net.snap_points(pts.select("_k", "city", "lat", "lon"), s.nodes, "_k")
    return snapped.select(F.col("_k.request_id").alias("request_id"), F.col("_k.side").alias("side"),
                          "node_id", "distance_m")


def landmark_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landmark names of named requests resolved to POIs."""
    return NetworkStages(spark, folder).resolution.drop("city")


def attraction_neighbour_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every named attraction linked to its three nearest, each pair once."""
    return NetworkStages(spark, folder).neighbour_pairs


def compare_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Safest against shortest route for every coordinate request."""
    s = NetworkStages(spark, folder)
    req = s.raw.route_requests.filter(
        F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull()
        & F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull())
    pairs = req.select(F.col("request_id").alias("key"), "city",
                       F.col("risk_penalty").alias("penalty"),
                       F.col("start_lat").alias("s_lat"), F.col("start_lon").alias("s_lon"),
                       F.col("end_lat").alias("e_lat"), F.col("end_lon").alias("e_lon"))
    r = _short_safe(_pair_routes(s, pairs, ["shortest", "safest"]))
    return r.select(
        F.col("key").alias("request_id"), "status", "short_km", "safe_km", "short_risk",
        "safe_risk", (F.col("safe_km") - F.col("short_km")).alias("extra_km"),
        (F.col("short_risk") - F.col("safe_risk")).alias("risk_saved"),
        F.when(F.col("status") == "unreachable", F.lit(None).cast("boolean"))
        .otherwise(F.col("_short_path") == F.col("path")).alias("same_path"),
        "short_weight", "safe_weight")


def route_between_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Safest and shortest routes between named landmarks, with status."""
    return NetworkStages(spark, folder).landmark_routes.drop("edge_keys")


def route_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Length, segment count and risk of every navigated landmark route."""
    s = NetworkStages(spark, folder)
    r = s.landmark_routes.filter(F.col("path").isNotNull())
    return r.select("request_id", (F.size("path") - 1).cast("long").alias("segments"),
                    F.col("safe_km").alias("km"), F.col("safe_risk").alias("risk"))


def _reach(routes: DataFrame) -> DataFrame:
    reached = F.col("status").isin("ok", "same_node")
    return routes.select("key", reached.alias("reached"),
                         F.when(reached, F.col("weight")).alias("safe_weight"),
                         F.when(reached, F.col("km")).alias("km"),
                         F.when(reached, F.col("risk")).alias("risk"))


def hub_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Safest route from each city's hub to every named attraction."""
    s = NetworkStages(spark, folder)
    hubs = s.cities.filter(F.col("hub_lat").isNotNull() & F.col("hub_lon").isNotNull()).select(
        "city", "hub_lat", "hub_lon")
    pairs = s.attractions.join(F.broadcast(hubs), "city").select(
        F.col("poi_ref").alias("key"), "city", F.lit(None).cast("double").alias("penalty"),
        F.col("hub_lat").alias("s_lat"), F.col("hub_lon").alias("s_lon"),
        F.col("lat").alias("e_lat"), F.col("lon").alias("e_lon"))
    r = _reach(_pair_routes(s, pairs, ["safest"]))
    return pairs.select("key", "city").join(r, "key").select(
        "city", F.col("key").alias("poi_ref"), "reached", "safe_weight", "km", "risk")


def neighbour_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Safest route between every pair of neighbouring attractions."""
    s = NetworkStages(spark, folder)
    pts = s.attractions.select("poi_ref", "lat", "lon")
    pairs = (s.neighbour_pairs.withColumn("key", F.monotonically_increasing_id()).checkpoint()
             .join(pts.select(F.col("poi_ref").alias("from_poi_ref"), F.col("lat").alias("s_lat"),
                              F.col("lon").alias("s_lon")), "from_poi_ref")
             .join(pts.select(F.col("poi_ref").alias("to_poi_ref"), F.col("lat").alias("e_lat"),
                              F.col("lon").alias("e_lon")), "to_poi_ref"))
    r = _reach(_pair_routes(s, pairs.select("key", "city", F.lit(None).cast("double")
                                            .alias("penalty"), "s_lat", "s_lon", "e_lat", "e_lon"),
                            ["safest"]))
    return pairs.select("key", "from_poi_ref", "to_poi_ref").join(r, "key").select(
        "from_poi_ref", "to_poi_ref", "reached", "safe_weight", "km", "risk")


def route_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered coordinates of every chosen landmark route with end connectors."""
    s = NetworkStages(spark, folder)
    r = s.landmark_routes.filter(F.col("path").isNotNull()).select(
        "request_id", "path", "start_poi_ref", "end_poi_ref")
    poi = s.pois.select("poi_ref", "lat", "lon")
    nodes = s.nodes.select("city", "node_id", F.col("y").alias("lat"), F.col("x").alias("lon"))
    city_of = s.raw.route_requests.select("request_id", "city")
    mid = (r.select("request_id", F.posexplode("path").alias("i", "node_id"))
           .join(city_of, "request_id").join(nodes, ["city", "node_id"])
           .select("request_id", (F.col("i") + 1).alias("seq"), F.lit("node").alias("kind"),
                   "lat", "lon"))
    first = r.join(poi.withColumnRenamed("poi_ref", "start_poi_ref"), "start_poi_ref").select(
        "request_id", F.lit(0).alias("seq"), F.lit("start").alias("kind"), "lat", "lon")
    last = r.join(poi.withColumnRenamed("poi_ref", "end_poi_ref"), "end_poi_ref").select(
        "request_id", (F.size("path") + 1).alias("seq"), F.lit("end").alias("kind"), "lat", "lon")
    return first.unionByName(mid).unionByName(last).select(
        "request_id", F.col("seq").cast("int"), "kind", "lat", "lon")


def route_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive street segments of every chosen landmark route."""
    return NetworkStages(spark, folder).segments.select(
        F.col("rid").alias("request_id"), "seq", "src", "dst", "length", "risk_score", "label",
        "bearing", "start_m")


def route_cumulative_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Metres walked at every node of every chosen route."""
    return NetworkStages(spark, folder).cumulative.withColumnRenamed("rid", "request_id")


def route_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Segments banded low, medium or high against their own route."""
    return NetworkStages(spark, folder).bands.withColumnRenamed("rid", "request_id")


def route_risk_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive same-band segments merged into stretches of line."""
    s = NetworkStages(spark, folder)
    return nav.risk_stretches(s.segments, s.bands).withColumnRenamed("rid", "request_id")


def street_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Street runs of every route with very short runs folded."""
    return NetworkStages(spark, folder).runs.withColumnRenamed("rid", "request_id")


def turn_by_turn_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered walking instructions ending with an arrival step."""
    return NetworkStages(spark, folder).directions.withColumnRenamed("rid", "request_id")


def route_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Current and next instruction and time left at every route node."""
    s = NetworkStages(spark, folder)
    return nav.route_progress(s.cumulative, s.runs, s.directions).withColumnRenamed(
        "rid", "request_id")


def risk_ahead_alerts(spark: SparkSession, folder: str, lookahead_m: float = 100.0) -> DataFrame:
    """Whether a high-risk segment starts within 100 m of every route node."""
    s = NetworkStages(spark, folder)
    return nav.risk_ahead(s.cumulative, s.bands, s.segments, lookahead_m).withColumnRenamed(
        "rid", "request_id")
