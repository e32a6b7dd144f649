"""Cleaning of incidents, area totals and POIs, with rule tagging.

Each raw incident row is tagged once with the first cleaning rule it fails;
the clean table, the quarantine table and the cleaning funnel are all views
of that single tagged pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.geometry import representative_point
from vigilmap.functions.text import category_slug, season_of_month

# Incident cleaning rules, in the order they apply.
INCIDENT_RULES = ["read", "has_coordinates", "in_box", "has_zone"]

# POI types a visitor stays at or visits.
VISITOR_POI_TYPES = ["hotel", "guest_house", "hostel", "apartment", "attraction", "museum",
                     "gallery", "viewpoint", "theme_park", "aquarium", "picnic_site"]

# POI types offered as named landmarks for routes and pickers.
ATTRACTION_TYPES = ["attraction", "museum", "gallery", "viewpoint"]

CLEAN_INCIDENT_COLUMNS = ["city", "month", "year", "month_number", "season", "category",
                          "latitude", "longitude", "zone_code", "zone_name", "crime_id",
                          "ingested_at"]


def force_key(source_file) -> F.Column:
    """Force key of a monthly file name 'YYYY-MM/YYYY-MM-<key>-street.csv'."""
    return F.regexp_extract(source_file, r"\d{4}-\d{2}-([^/]+)-street\.csv$", 1)


def in_box(lat, lon) -> F.Column:
    """Inclusive bounding-box test against the joined city columns."""
    return (lat.between(F.col("min_lat"), F.col("max_lat"))
            & lon.between(F.col("min_lon"), F.col("max_lon")))


def tag_incidents(crimes: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw incident rows with ``city`` (null when the file's force key matches
    no city) and ``failed_rule``: the first rule the row fails, null if kept."""
    dim = cities.select("city", F.col("source_key").alias("_key"),
                                "min_lat", "min_lon", "max_lat", "max_lon")
    df = crimes.withColumn("_key", force_key(F.col("source_file"))).join(dim, "_key", "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    failed = (F.when(F.col("city").isNull(), F.lit("read"))
              .when(lat.isNull() | lon.isNull(), F.lit("has_coordinates"))
              .when(~in_box(lat, lon), F.lit("in_box"))
              .when(F.col("lsoa_code").isNull(), F.lit("has_zone")))
    return df.withColumn("failed_rule", failed).drop("_key", "min_lat", "min_lon",
                                                      "max_lat", "max_lon")


def shape_incidents(tagged_kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed clean incident columns (plus any ``extra`` columns) from kept raw rows."""
    month = F.to_date(F.col("month"), "yyyy-MM")
    return (tagged_kept
            .withColumn("month", month)
            .withColumn("year", F.year("month"))
            .withColumn("month_number", F.month("month"))
            .withColumn("season", season_of_month(F.col("month_number")))
            .withColumn("category", category_slug(F.col("crime_type")))
            .withColumnRenamed("lsoa_code", "zone_code")
            .withColumnRenamed("lsoa_name", "zone_name")
            .select(*CLEAN_INCIDENT_COLUMNS, *extra))


def clean_incidents(crimes: DataFrame, cities: DataFrame) -> DataFrame:
    """Clean, typed incidents of the point cities; repeated rows stay repeated.

    Rows without coordinates or a zone are rejected by some rule whatever
    their file, so they are filtered first: the null checks reach the Parquet
    scan as pushed filters."""
    present = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
               & F.col("lsoa_code").isNotNull())
    return shape_incidents(tag_incidents(crimes.filter(present), cities)
                           .filter(F.col("failed_rule").isNull()))


def quarantined_incidents(crimes: DataFrame, cities: DataFrame) -> DataFrame:
    """Rejected raw rows with the first rule they failed."""
    return tag_incidents(crimes, cities).filter(F.col("failed_rule").isNotNull())


def cleaning_funnel(crimes: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows before and after each cleaning rule per city, in rule order.

    One aggregation pass: rows_after of step k counts rows that fail no rule
    up to k; rows whose file matches no city belong to no city."""
    tagged = tag_incidents(crimes, cities).filter(F.col("city").isNotNull())
    idx = F.array_position(F.array(*[F.lit(r) for r in INCIDENT_RULES]), F.col("failed_rule"))
    tagged = tagged.withColumn("_fail", F.coalesce(idx, F.lit(len(INCIDENT_RULES) + 1)))
    aggs = [F.count_if(F.col("_fail") > i + 1).alias(f"s{i + 1}") for i in range(len(INCIDENT_RULES))]
    per_city = tagged.groupBy("city").agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{r}', s{i + 1}" for i, r in enumerate(INCIDENT_RULES))
    long = per_city.selectExpr("city", f"stack({len(INCIDENT_RULES)}, {stack}) "
                                       "as (step_number, step, rows_after)")
    prev = F.lag("rows_after").over(Window.partitionBy("city").orderBy("step_number"))
    return (long.withColumn("rows_before", F.coalesce(prev, F.col("rows_after")))
            .select("city", F.col("step_number").cast("int"), "step", "rows_before",
                    "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("dropped")))


def clean_area_totals(totals: DataFrame, cities: DataFrame) -> DataFrame:
    """Per-city, per-year, per-category counts for the totals cities.

    Only the exact area names of totals cities are kept; subtotal and total
    rows ('all-' categories) are dropped so nothing is counted twice."""
    dim = (cities.filter(F.col("nation") == "scotland")
           .select("city", F.col("source_key").alias("feature_name")))
    return (totals.join(dim, "feature_name")
            .withColumn("category", category_slug(F.col("crime_or_offence")))
            .filter(~F.col("category").startswith("all-"))
            .select("city",
                    F.substring_index("date_code", "/", 1).cast("int").alias("year"),
                    "category",
                    F.col("value").cast("double").alias("crime_count")))


def poi_city(source_file) -> F.Column:
    """City key of a POI file name '<city>_poi.geojson'."""
    return F.regexp_extract(source_file, r"^(.*)_poi\.geojson$", 1)


def clean_pois(features: DataFrame, cities: DataFrame,
               keep_types: list[str] | None = None) -> DataFrame:
    """One located visitor POI per kept feature, clipped to its city's box."""
    keep = keep_types or VISITOR_POI_TYPES
    dim = cities.select("city", "min_lat", "min_lon", "max_lat", "max_lon")
    pt = representative_point(F.col("geometry.type"), F.col("geometry.coordinates"))
    df = (features
          .filter(F.col("tourism").isin(*keep))
          .select(poi_city(F.col("source_file")).alias("city"), "poi_ref", "name",
                  F.col("tourism").alias("poi_type"), pt.alias("_pt"))
          .filter(F.col("_pt").isNotNull())
          .select("city", "poi_ref", "name", "poi_type",
                  F.col("_pt.lat").alias("lat"), F.col("_pt.lon").alias("lon"))
          .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return (df.join(dim, "city")
            .filter(in_box(F.col("lat"), F.col("lon")))
            .select("city", "poi_ref", "name", "poi_type", "lat", "lon"))


def named_attraction_rows(pois: DataFrame) -> DataFrame:
    """Clean POIs that can serve as named landmarks (attraction types with a name)."""
    return pois.filter(F.col("poi_type").isin(*ATTRACTION_TYPES) & F.col("name").isNotNull())
