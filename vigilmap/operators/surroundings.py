"""Incidents around landmarks and inside mapped boundaries.

Incidents stand at few distinct positions (they are published snapped to map
points), so both reports first count the rows of every position and then join
positions, never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.text import display_key
from vigilmap.operators.cleaning import named_attraction_rows, tag_incidents
from vigilmap.operators.spatial import sums_within

# Order in which seasons with equally many incidents win.
SEASONS = ["winter", "spring", "summer", "autumn"]

# Height in degrees of the latitude bands in which points meet boundary sides.
BAND_DEGREES = 0.01


def attraction_incident_profile(pois: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per named attraction: incidents within 500 m and 1 km, the most
    frequent category and season within 500 m, and its rank in the city by
    incidents within 500 m."""
    attractions = named_attraction_rows(pois).select("city", "poi_ref", "name", "lat", "lon")
    # Names of the categories, the smallest first: of equal counts the first wins.
    categories = [r[0] for r in incidents.select("category").distinct().orderBy("category").collect()]
    places = incidents.groupBy("city", "latitude", "longitude").agg(F.array(
        *[F.count_if(F.col("category").eqNullSafe(F.lit(c))) for c in categories],
        *[F.count_if(F.col("season") == s) for s in SEASONS]).alias("counts"))
    spot = ["city", "lat", "lon"]
    sums = sums_within(attractions.select(*spot).distinct(), places, by=["city"], counts="counts",
                       radii_km={"close": 0.5, "wide": 1.0}, target_lat="latitude", target_lon="longitude")

    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)

    def most(names: list[str | None], counts: Column) -> Column:
        top = F.array_max(counts)
        return F.when(top > 0, F.get(F.array(*map(F.lit, names)), (F.array_position(counts, top) - 1).cast("int")))

    by_category = {name: F.slice(name, 1, len(categories)) for name in ("close", "wide")}
    profile = sums.select(
        *spot, total(by_category["close"]).alias("incidents_500m"), total(by_category["wide"]).alias("incidents_1km"),
        most(categories, by_category["close"]).alias("top_category"),
        most(SEASONS, F.slice("close", len(categories) + 1, len(SEASONS))).alias("peak_season"))
    order = Window.partitionBy("city").orderBy(F.desc("incidents_500m"), "poi_ref")
    zero = F.lit(0).cast("long")
    return (attractions.join(profile, spot, "left")
            .withColumn("incidents_500m", F.coalesce("incidents_500m", zero))
            .withColumn("incidents_1km", F.coalesce("incidents_1km", zero))
            .select("city", "poi_ref", "name", "incidents_500m", "incidents_1km", "top_category",
                    "peak_season", F.row_number().over(order).alias("rank")))


def boundary_sides(boundaries: DataFrame) -> DataFrame:
    """(city, x1, y1, x2, y2): the sides of every ring of every Polygon and
    MultiPolygon; other or missing geometries have none."""
    parts = F.when(F.col("geometry.type") == "Polygon",
                   F.array(F.from_json("geometry.coordinates", "array<array<array<double>>>")))
    parts = parts.when(F.col("geometry.type") == "MultiPolygon",
                       F.from_json("geometry.coordinates", "array<array<array<array<double>>>>"))
    rings = boundaries.select("city", F.explode(F.flatten(parts)).alias("ring"))
    ends = F.arrays_zip(F.slice("ring", 1, F.greatest(F.size("ring") - 1, F.lit(0))).alias("a"),
                        F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))).alias("b"))
    return (rings.select("city", F.explode(ends).alias("side"))
            .select("city", F.col("side.a")[0].alias("x1"), F.col("side.a")[1].alias("y1"),
                    F.col("side.b")[0].alias("x2"), F.col("side.b")[1].alias("y2")))


def boundary_coverage(boundaries: DataFrame, crimes: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per boundary: all recorded incidents inside it, the clean ones of
    its own city inside and outside, and the share of the former that is scored.

    A position is inside when the sides to its right are crossed an odd number
    of times; it meets only sides that pass through its band of latitude."""
    tagged = tag_incidents(crimes, cities)
    places = (tagged.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .groupBy(F.col("city").alias("scored_city"), "latitude", "longitude")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("failed_rule").isNull()).alias("clean")))
    x, y = F.col("longitude"), F.col("latitude")

    def band(latitude):
        return F.floor(latitude / BAND_DEGREES)

    sides = boundary_sides(boundaries).filter("y1 <> y2").withColumn("band", F.explode(F.sequence(
        band(F.least("y1", "y2")), band(F.greatest("y1", "y2")))))
    crossed = (((F.col("y1") > y) != (F.col("y2") > y))
               & (x < F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))))
    spots = places.select("latitude", "longitude").distinct().withColumn("band", band(y))
    inside = (spots.join(sides, "band").filter(crossed).groupBy("city", "latitude", "longitude")
              .agg(F.count(F.lit(1)).alias("crossings")).filter("crossings % 2 = 1"))

    names = cities.select(display_key(F.col("display_name")).alias("_k"), F.col("city").alias("own_city"))
    named = boundaries.select("city", display_key(F.col("city")).alias("_k")).join(names, "_k", "left").drop("_k")
    own = F.col("scored_city") == F.col("own_city")
    held = (inside.join(places, ["latitude", "longitude"]).join(named, "city").groupBy("city")
            .agg(F.sum("n").alias("incidents_inside"), F.sum(F.when(own, F.col("clean"))).alias("scored_inside")))
    scored = places.groupBy(F.col("scored_city").alias("own_city")).agg(F.sum("clean").alias("scored"))
    zero = F.lit(0).cast("long")
    return (named.join(held, "city", "left").join(scored, "own_city", "left")
            .select("city", F.coalesce("incidents_inside", zero).alias("incidents_inside"),
                    F.coalesce("scored_inside", zero).alias("scored_inside"),
                    (F.coalesce("scored", zero) - F.coalesce("scored_inside", zero)).alias("scored_outside"))
            .withColumn("share_scored", F.when(F.col("incidents_inside") > 0,
                                               F.col("scored_inside") / F.col("incidents_inside"))))
