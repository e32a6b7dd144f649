"""Incident-level spatial features and the zone-month table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.geo import haversine_km
from vigilmap.operators.spatial import knn, radius_counts
from vigilmap.session import work_root

# Parts that a range of values is cut into when a quantile is closed in on.
STEPS = 1024

# Distances between landmarks and POIs that one task works out.
PAIRS_PER_TASK = 20_000_000

ZONE_MONTH_KEY = ["city", "zone_code", "year", "month_number"]


def nearest_poi_distance(incidents: DataFrame, pois: DataFrame) -> DataFrame:
    """Every incident with ``distance_to_nearest_poi_km`` to the nearest POI of
    its city (no distance cap).  Incidents of a city without POIs are dropped.

    The search runs once per distinct (city, coordinate): incident points are
    anonymised snap points, so this shrinks the spatial join by orders of
    magnitude and bounds the work of a hot zone.
    """
    pts = (incidents.select("city", "latitude", "longitude").distinct()
           .withColumn("_loc", F.struct("latitude", "longitude")))
    near = knn(pts, pois, by=["city"], point_key="_loc", target_key="poi_ref", k=1,
               point_lat="latitude", point_lon="longitude")
    near = near.select("city", F.col("_loc.latitude").alias("latitude"),
                       F.col("_loc.longitude").alias("longitude"),
                       F.col("distance_km").alias("distance_to_nearest_poi_km"))
    return incidents.join(near, ["city", "latitude", "longitude"])


def zone_month_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (city, zone, year, month); months without rows are absent."""
    return incidents.groupBy(*ZONE_MONTH_KEY).agg(F.count(F.lit(1)).alias("crime_count"))


def quantile_cuts(df: DataFrame, value: str, by: list[str],
                  cuts: tuple[float, float] = (0.33, 0.66)) -> DataFrame:
    """Exact interpolated quantiles (position (n-1)p) of ``value`` per group."""
    return df.groupBy(*by).agg(
        F.percentile(F.col(value).cast("double"), F.lit(cuts[0])).alias("cut_low"),
        F.percentile(F.col(value).cast("double"), F.lit(cuts[1])).alias("cut_high"))


def quantile_labels(df: DataFrame, value: str, by: list[str],
                    cuts: tuple[float, float] = (0.33, 0.66), label: str = "risk_label") -> DataFrame:
    """'low' at or below the first cut, 'medium' at or below the second, else 'high'.

    The per-group cuts are a tiny table (one row per city) joined back."""
    q = quantile_cuts(df, value, by, cuts)
    v = F.col(value)
    lab = (F.when(v <= F.col("cut_low"), F.lit("low"))
           .when(v <= F.col("cut_high"), F.lit("medium"))
           .otherwise(F.lit("high")))
    return df.join(q, by).withColumn(label, lab).drop("cut_low", "cut_high")


def zone_month_features(with_distance: DataFrame) -> DataFrame:
    """Zone-month model rows: count, POI distance features, most common category
    (ties to the smallest string) and the per-city three-level risk label."""
    key = ["city", "zone_code", "zone_name", "year", "month_number", "season"]
    distance = F.col("distance_to_nearest_poi_km")
    # Counted per category first: most rows then never leave their task.
    counted = with_distance.groupBy(*key, "category").agg(
        F.count("category").alias("_n"), F.sum(distance).alias("_sum"), F.count(distance).alias("_measured"),
        F.min(distance).alias("_min"))
    usual = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("_n")).alias("less"), "category")))
    agg = counted.groupBy(*key).agg(
        F.sum("_n").alias("crime_count"),
        F.try_divide(F.sum("_sum"), F.sum("_measured")).alias("avg_distance_to_poi_km"),
        F.min("_min").alias("min_distance_to_poi_km"), usual["category"].alias("most_common_category"))
    # Saved: labels and scores read this small table several times, not the incidents.
    work_root(with_distance.sparkSession)
    agg = agg.checkpoint()
    return quantile_labels(agg, "crime_count", ["city"]).select(
        "city", "zone_code", "zone_name", "year", "month_number", "season", "crime_count",
        "avg_distance_to_poi_km", "min_distance_to_poi_km", "most_common_category", "risk_label")


def zone_label_cuts(zone_months: DataFrame) -> DataFrame:
    """Each city's two count cuts with the number of zone-months per label."""
    q = quantile_cuts(zone_months, "crime_count", ["city"])
    counts = zone_months.groupBy("city").agg(
        F.count(F.lit(1)).alias("zone_months"),
        F.count_if(F.col("risk_label") == "low").alias("low"),
        F.count_if(F.col("risk_label") == "medium").alias("medium"),
        F.count_if(F.col("risk_label") == "high").alias("high"))
    return q.join(counts, "city").select("city", "cut_low", "cut_high", "zone_months",
                                         "low", "medium", "high")


def zone_centres(incidents: DataFrame) -> DataFrame:
    """Mean incident position per zone, every row counted."""
    return (incidents.filter(F.col("zone_code").isNotNull())
            .groupBy("city", "zone_code")
            .agg(F.avg("latitude").alias("centre_lat"), F.avg("longitude").alias("centre_lon"),
                 F.count(F.lit(1)).alias("incidents")))


def zone_poi_density(centres: DataFrame, pois: DataFrame) -> DataFrame:
    """POIs within 500 m and 1 km of every zone centre (zero when none)."""
    return radius_counts(centres, pois, by=["city"], centre_key="zone_code",
                         radii_km={"poi_count_within_500m": 0.5, "poi_count_within_1km": 1.0},
                         centre_lat="centre_lat", centre_lon="centre_lon")


def model_table(zone_months: DataFrame, density: DataFrame, *extra: str) -> DataFrame:
    """Zone-month rows with their zone's POI counts (same counts every month)
    and any ``extra`` columns of theirs."""
    return zone_months.join(density, ["city", "zone_code"], "left").select(
        "city", "zone_code", "year", "month_number", "season", "crime_count",
        "avg_distance_to_poi_km", "min_distance_to_poi_km", "most_common_category",
        "risk_label", "poi_count_within_500m", "poi_count_within_1km", *extra)


def incidents_labelled(with_distance: DataFrame, zone_months: DataFrame) -> DataFrame:
    """Incidents with their zone-month's count and risk label (null when none).

    A zone code that goes by two names has a zone-month for each."""
    same = " AND ".join([*(f"i.{c} = z.{c}" for c in ZONE_MONTH_KEY), "i.zone_name <=> z.zone_name"])
    return with_distance.alias("i").join(zone_months.alias("z"), F.expr(same), "left").select(
        "i.city", "i.zone_code", "i.year", "i.month_number", "i.category",
        "i.distance_to_nearest_poi_km", F.col("z.crime_count").alias("zone_month_count"), "z.risk_label")


def first_poi_by_name(pois: DataFrame) -> DataFrame:
    """Each distinct (city, exact name) at its smallest poi_ref."""
    return (pois.filter(F.col("name").isNotNull())
            .groupBy("city", "name")
            .agg(F.min(F.struct("poi_ref", "lat", "lon")).alias("_p"))
            .select("city", "name", F.col("_p.poi_ref").alias("poi_ref"),
                    F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon")))


def landmark_features(requests: DataFrame, pois: DataFrame, key: str = "scenario_id") -> DataFrame:
    """Model features of a named landmark from the POIs around it.

    The landmark is the POI of the request's city with exactly that name
    (smallest poi_ref).  Features are measured against every other POI of the
    city whose name differs or is null.  The distance work is done once per
    distinct requested landmark, not once per request."""
    req = requests.filter(F.col("landmark").isNotNull()).select(key, "city", "landmark")
    marks = first_poi_by_name(pois).withColumnRenamed("name", "landmark")
    wanted = req.select("city", "landmark").distinct().join(marks, ["city", "landmark"])
    others = pois.select("city", F.col("name").alias("_oname"), F.col("lat").alias("_olat"),
                         F.col("lon").alias("_olon"))
    d = haversine_km("lat", "lon", "_olat", "_olon")
    # A city's pairs are dealt to as many tasks as their number asks for.
    pairs = (wanted.groupBy("city").agg(F.count("*").alias("_w")).join(others.groupBy("city").agg(F.count("*").alias("_o")), "city")
             .select("city", F.ceil(F.col("_w") * F.col("_o") / PAIRS_PER_TASK).alias("_parts")))
    others = others.join(pairs, "city").withColumn("_part", F.pmod(F.xxhash64("_olat", "_olon", "_oname"), F.col("_parts"))).drop("_parts")
    spread = wanted.join(pairs, "city").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    feats = (spread.join(others, ["city", "_part"])
             .filter(~F.col("_oname").eqNullSafe(F.col("landmark")))
             .groupBy("city", "landmark")
             .agg(F.avg(d).alias("avg_distance_km"), F.min(d).alias("min_distance_km"),
                  F.count_if(d <= 0.5).alias("poi_count_500m"),
                  F.count_if(d <= 1.0).alias("poi_count_1km")))
    found = wanted.select("city", "landmark", F.lit(True).alias("found"))
    out = req.join(found, ["city", "landmark"], "left").join(feats, ["city", "landmark"], "left")
    return out.select(
        key, F.coalesce("found", F.lit(False)).alias("found"), "avg_distance_km",
        "min_distance_km",
        F.when(F.col("found"), F.coalesce("poi_count_500m", F.lit(0))).cast("long")
        .alias("poi_count_500m"),
        F.when(F.col("found"), F.coalesce("poi_count_1km", F.lit(0))).cast("long")
        .alias("poi_count_1km"))


def exact_quantiles(counted: DataFrame, by: list[str], shares: dict[str, float]) -> DataFrame:
    """Interpolated quantiles per group of ``counted`` (``by``, v and its number
    of rows c), one column per name in ``shares``.

    A quantile lies between two ranks.  Each rank's value is closed in on: its
    range is cut into STEPS parts, the rows in each are counted, and the part
    that holds the rank is the next range, until one value is left.  No group's
    values ever have to be sorted in one task."""
    n = counted.groupBy(*by).agg(F.sum("c").alias("_n"), F.min("v").alias("_low"), F.max("v").alias("_high"))
    ranks = n.select(*by, "_low", "_high", F.lit(0).cast("long").alias("_below"), F.explode(F.array_distinct(F.flatten(F.array(*[
        F.array(F.floor((F.col("_n") - 1) * q), F.ceil((F.col("_n") - 1) * q)) for q in shares.values()])))).alias("_rank")).checkpoint()
    key = [*by, "_rank"]
    while not ranks.filter("_low < _high").isEmpty():
        part = F.floor((F.col("v") - F.col("_low")) / (F.col("_high") - F.col("_low")) * STEPS)
        parts = (counted.join(F.broadcast(ranks.filter("_low < _high")), by).filter("v between _low and _high")
                 .groupBy(*key, "_below", F.least(part, F.lit(STEPS - 1)).alias("_part"))
                 .agg(F.sum("c").alias("_c"), F.min("v").alias("_low"), F.max("v").alias("_high")))
        before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        narrowed = (parts.withColumn("_below", F.col("_below") + F.coalesce(F.sum("_c").over(before), F.lit(0)))
                    .filter("_below <= _rank and _rank < _below + _c").select(*ranks.columns))
        ranks = ranks.filter("_low = _high").unionByName(narrowed).checkpoint()
    values = ranks.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias("_values"))

    def quantile(q: float) -> F.Column:
        at = (F.col("_n") - 1) * q
        low, high = (F.element_at("_values", end.cast("long")) for end in (F.floor(at), F.ceil(at)))
        return low + (high - low) * (at - F.floor(at))

    return n.join(values, by).select(*by, *[quantile(q).alias(name) for name, q in shares.items()])


def numeric_profile(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max per group."""
    work_root(df.sparkSession)
    counted = (df.select(*by, F.col(value).cast("double").alias("v")).filter("v is not null")
               .groupBy(*by, "v").agg(F.count("*").alias("c")).checkpoint())
    means = counted.groupBy(*by).agg(F.sum("c").alias("n"), (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
                                     F.min("v").alias("min"), F.max("v").alias("max"))
    spread = (counted.join(F.broadcast(means), by).groupBy(*by, "n", "mean", "min", "max")
              .agg(F.sum(F.col("c") * F.pow(F.col("v") - F.col("mean"), 2)).alias("_squares")))
    quartiles = exact_quantiles(counted, by, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return spread.join(quartiles, by).select(
        *by, "n", "mean", F.when(F.col("n") > 1, F.sqrt(F.col("_squares") / (F.col("n") - 1))).alias("stddev"),
        "min", "q25", "median", "q75", "max")
