"""Data-quality checks, catalogues, shares and distribution reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.text import display_key, score_band
from vigilmap.operators.cleaning import named_attraction_rows, poi_city

KM_PER_DEG_LAT = 110540.0   # metres per degree of latitude used for heat-map cells
M_PER_DEG_LON_EQ = 111320.0  # metres per degree of longitude at the equator


def validate_lookups(cities: DataFrame, footfall: DataFrame, severity: DataFrame) -> DataFrame:
    """One row per broken rule of the lookup tables, naming the offending key."""
    ff_counts = cities.select("city").join(
        footfall.groupBy("city").agg(F.count(F.lit(1)).alias("n")), "city", "left")
    missing = ff_counts.filter(F.col("n").isNull()).select(
        F.lit("footfall_missing").alias("rule"), F.col("city").alias("detail"))
    repeated = ff_counts.filter(F.col("n") > 1).select(
        F.lit("footfall_repeated").alias("rule"), F.col("city").alias("detail"))
    not_pos = footfall.filter(~(F.col("annual_overnight_trips_millions") > 0)
                              | F.col("annual_overnight_trips_millions").isNull()).select(
        F.lit("footfall_not_positive").alias("rule"), F.col("city").alias("detail"))
    key = F.concat_ws("/", "nation", "category")
    w = F.col("weight")
    out_range = severity.filter(w.isNull() | (w < 1) | (w > 10)
                                | (w.cast("double") != F.floor(w.cast("double")))).select(
        F.lit("weight_out_of_range").alias("rule"), key.alias("detail"))
    rep_w = (severity.groupBy("nation", "category").count().filter(F.col("count") > 1)
             .select(F.lit("weight_repeated").alias("rule"), key.alias("detail")))
    bad_box = cities.filter(~((F.col("min_lat") < F.col("max_lat"))
                              & (F.col("min_lon") < F.col("max_lon")))).select(
        F.lit("bad_box").alias("rule"), F.col("city").alias("detail"))
    return (missing.unionByName(repeated).unionByName(not_pos).unionByName(out_range)
            .unionByName(rep_w).unionByName(bad_box).distinct())


def assert_lookups_valid(cities: DataFrame, footfall: DataFrame, severity: DataFrame) -> None:
    """Stop a scoring job when any lookup rule is broken."""
    broken = validate_lookups(cities, footfall, severity).collect()
    if broken:
        raise ValueError(f"lookup tables break rules in {len(broken)} places: "
                         + ", ".join(f"{r.rule}:{r.detail}" for r in broken))


def weight_coverage(incidents: DataFrame, area_totals: DataFrame, cities: DataFrame,
                    severity: DataFrame) -> DataFrame:
    """Per city: categories without a weight, and weights never seen in the data."""
    seen = (incidents.select("city", "category").unionByName(area_totals.select("city", "category"))
            .distinct().join(cities.select("city", "nation"), "city"))
    weights = severity.select("nation", "category").distinct()
    no_weight = seen.join(weights, ["nation", "category"], "left_anti").select(
        "city", "category", F.lit("no_weight").alias("issue"))
    city_weights = seen.select("city", "nation").distinct().join(weights, "nation")
    no_data = city_weights.join(seen.select("city", "category"), ["city", "category"],
                                "left_anti").select("city", "category",
                                                    F.lit("no_data").alias("issue"))
    return no_weight.unionByName(no_data)


def area_yearly_totals(area_totals: DataFrame) -> DataFrame:
    """Sum of recorded counts over all categories per totals city and year."""
    return area_totals.groupBy("city", "year").agg(
        F.sum("crime_count").alias("crime_count"),
        F.count_distinct("category").alias("categories"))


def value_shares(df: DataFrame, value: str, by: str, count_name: str,
                 share_denominator_nonnull: bool = True) -> DataFrame:
    """Counts and shares of ``value`` per ``by`` group and over all groups
    (``by`` null), in one grouping-sets pass.  Null values are left out."""
    base = df.filter(F.col(value).isNotNull()) if share_denominator_nonnull else df
    counts = (base.cube(by, value).agg(F.count(F.lit(1)).alias(count_name),
                                       F.grouping(by).alias("_gb"),
                                       F.grouping(value).alias("_gv"))
              .filter(F.col("_gv") == 0))
    totals = (base.cube(by).agg(F.count(F.lit(1)).alias("_total"), F.grouping(by).alias("_gb")))
    joined = counts.alias("c").join(
        totals.alias("t"),
        (F.col(f"c.{by}").eqNullSafe(F.col(f"t.{by}"))) & (F.col("c._gb") == F.col("t._gb")))
    return joined.select(F.col(f"c.{by}").alias(by), F.col(f"c.{value}").alias(value),
                         F.col(f"c.{count_name}").alias(count_name),
                         (F.col(f"c.{count_name}") / F.col("t._total")).alias("share"))


def poi_type_shares(features: DataFrame) -> DataFrame:
    """Raw POI features by tourism type, per city and overall, with shares."""
    df = features.select(poi_city(F.col("source_file")).alias("city"),
                         F.col("tourism").alias("poi_type"))
    return value_shares(df, "poi_type", "city", "features")


def label_shares(zone_months: DataFrame) -> DataFrame:
    """Balance of risk labels per city and overall."""
    return value_shares(zone_months, "risk_label", "city", "zone_months")


def incident_density_grid(incidents: DataFrame, cities: DataFrame, city: str | None = None,
                          year: int | None = None, season: str | None = None,
                          cell_m: float = 250.0) -> DataFrame:
    """Clean incidents per square grid cell of each city (optionally one city,
    year and season), with the mean position of each cell's rows."""
    df = incidents
    if city is not None:
        df = df.filter(F.col("city") == city)
    if year is not None:
        df = df.filter(F.col("year") == year)
    if season is not None:
        df = df.filter(F.col("season") == season)
    box = cities.select("city", "min_lat", "min_lon", "max_lat", "max_lon")
    mid = F.radians((F.col("min_lat") + F.col("max_lat")) / 2)
    cx = F.floor((F.col("longitude") - F.col("min_lon")) * M_PER_DEG_LON_EQ * F.cos(mid)
                 / F.lit(cell_m)).cast("int")
    cy = F.floor((F.col("latitude") - F.col("min_lat")) * KM_PER_DEG_LAT / F.lit(cell_m)).cast("int")
    return (df.join(box, "city").select("city", cx.alias("cell_x"), cy.alias("cell_y"),
                                        "latitude", "longitude")
            .groupBy("city", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg("latitude").alias("centre_lat"),
                 F.avg("longitude").alias("centre_lon")))


def incident_heat_kernel(incidents: DataFrame, cities: DataFrame, city: str | None = None,
                         year: int | None = None, season: str | None = None,
                         cell_m: float = 100.0, bandwidth_m: float = 250.0) -> DataFrame:
    """Continuous heat surface: Gaussian kernel density of incidents on a grid.

    Each occupied cell spreads its count to cells within three bandwidths
    (exploding a fixed stencil of offsets), then cells are summed.  Counts are
    pre-aggregated per cell first, so the stencil is applied once per cell,
    not once per incident.  ``heat`` is expected incidents per km^2."""
    cells = incident_density_grid(incidents, cities, city, year, season, cell_m)
    reach = int(math.ceil(3 * bandwidth_m / cell_m))
    offsets = [(dx, dy) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
               if (dx * dx + dy * dy) * cell_m * cell_m <= (3 * bandwidth_m) ** 2]
    norm = 1.0 / (2 * math.pi * (bandwidth_m / 1000.0) ** 2)
    stencil = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                                 F.lit(norm * math.exp(-((dx * dx + dy * dy) * cell_m * cell_m)
                                                       / (2 * bandwidth_m ** 2))).alias("k"))
                        for dx, dy in offsets])
    spread = (cells.select("city", "cell_x", "cell_y", "incidents",
                           F.explode(stencil).alias("o"))
              .select("city", (F.col("cell_x") + F.col("o.dx")).alias("cell_x"),
                      (F.col("cell_y") + F.col("o.dy")).alias("cell_y"),
                      (F.col("incidents") * F.col("o.k")).alias("w")))
    box = cities.select("city", "min_lat", "min_lon", "max_lat")
    mid = F.radians((F.col("min_lat") + F.col("max_lat")) / 2)
    heat = spread.groupBy("city", "cell_x", "cell_y").agg(F.sum("w").alias("heat"))
    return (heat.join(box, "city").select(
        "city", "cell_x", "cell_y",
        (F.col("min_lat") + (F.col("cell_y") + 0.5) * F.lit(cell_m) / KM_PER_DEG_LAT).alias("lat"),
        (F.col("min_lon") + (F.col("cell_x") + 0.5) * F.lit(cell_m)
         / (M_PER_DEG_LON_EQ * F.cos(mid))).alias("lon"),
        "heat"))


def category_catalogue(incidents: DataFrame) -> DataFrame:
    """Distinct categories per city with row counts and first and last month."""
    return incidents.groupBy("city", "category").agg(
        F.count(F.lit(1)).alias("incidents"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))


def named_attractions(pois: DataFrame, n: int = 20) -> DataFrame:
    """First n distinct attraction names per city in file order (poi_ref)."""
    first = (named_attraction_rows(pois).groupBy("city", "name")
             .agg(F.min(F.struct("poi_ref", "poi_type")).alias("_f"))
             .select("city", "name", F.col("_f.poi_ref").alias("poi_ref"),
                     F.col("_f.poi_type").alias("poi_type")))
    pos = F.row_number().over(Window.partitionBy("city").orderBy("poi_ref"))
    return (first.withColumn("position", pos.cast("int")).filter(F.col("position") <= n)
            .select("city", "position", "name", "poi_ref", "poi_type"))


# Percentiles reported by the approximate distance profile.
APPROX_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def distance_quantiles_approx(with_distance: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-city percentiles of nearest-POI distance from one mergeable sketch
    pass (``percentile_approx``; rank error at most n / accuracy)."""
    ps = APPROX_PERCENTILES
    agg = with_distance.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("distance_to_nearest_poi_km", ps, accuracy).alias("_q"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("q"))
    return (agg.select("city", "n", F.explode(zipped).alias("z"))
            .select("city", F.col("z.p").alias("p"), "n", F.col("z.q").alias("distance_km")))


def late_rows_report(incidents: DataFrame, late_days: int = 60) -> DataFrame:
    """Rows per city and month, and how many were published more than
    ``late_days`` after the month ended (UTC)."""
    nxt = F.add_months("month", 1)
    cutoff = F.make_timestamp(F.year(nxt), F.month(nxt), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                              F.lit("UTC")) + F.expr(f"INTERVAL {late_days} DAYS")
    late = F.col("ingested_at") > cutoff
    return incidents.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"),
        F.max("ingested_at").alias("latest_ingested_at"))


def duplicate_incident_report(tagged_kept_raw: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Rows, distinct full rows and repeated rows per city and month.

    Distinctness compares every raw column with null equal to null, via a
    hash-free grouping on the full row (two-level aggregation, so a hot month
    is pre-aggregated before it is shuffled by (city, month))."""
    per_row = (tagged_kept_raw.groupBy("city", *raw_columns).agg(F.count(F.lit(1)).alias("_c"))
               .select("city", F.to_date(F.col("month"), "yyyy-MM").alias("month"), "_c"))
    return per_row.groupBy("city", "month").agg(
        F.sum("_c").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
        "city", "month", "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))


def boundary_scores(boundaries: DataFrame, ranking: DataFrame, cities: DataFrame) -> DataFrame:
    """Boundary polygons with their city's published score (unscored kept)."""
    dim = cities.select("city", "display_name")
    scored = (ranking.join(dim, "city")
              .select(display_key(F.col("display_name")).alias("_k"), "city_level_tvs"))
    return (boundaries.withColumn("_k", display_key(F.col("city")))
            .join(scored, "_k", "left")
            .select("city", F.col("geometry.type").alias("geometry_type"),
                    F.col("geometry.coordinates").alias("coordinates"), "city_level_tvs",
                    score_band(F.col("city_level_tvs")).alias("score_band")))
