"""Queries over clean incidents, area totals and POIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilmap.operators import cleaning, reports, surroundings, zones
from vigilmap.plans.context import Stages
from vigilmap.sources.tables import RAW_COLUMNS


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, typed incident table of the point cities."""
    return Stages(spark, folder).incidents


def clean_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-city, per-year, per-category counts of the totals cities."""
    return Stages(spark, folder).area_totals


def clean_pois(spark: SparkSession, folder: str) -> DataFrame:
    """Located, typed visitor POIs clipped to their city."""
    return Stages(spark, folder).pois


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each incident cleaning rule, per city."""
    s = Stages(spark, folder)
    return cleaning.cleaning_funnel(s.raw.street_crimes, s.cities)


def validate_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Broken rules of the city, footfall and severity lookups."""
    s = Stages(spark, folder)
    return reports.validate_lookups(s.cities, s.raw.footfall, s.raw.severity_weights)


def weight_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Categories without a weight and weights without data, per city."""
    s = Stages(spark, folder)
    return reports.weight_coverage(s.incidents, s.area_totals, s.cities, s.raw.severity_weights)


def incident_nearest_poi(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean incident with the distance to its nearest visitor POI."""
    return Stages(spark, folder).with_distance.select(
        "city", "zone_code", "year", "month_number", "category", "latitude", "longitude",
        "distance_to_nearest_poi_km")


def zone_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incident rows per zone and month."""
    return zones.zone_month_counts(Stages(spark, folder).incidents)


def zone_month_features(spark: SparkSession, folder: str) -> DataFrame:
    """The zone-month model table with its per-city risk labels."""
    return Stages(spark, folder).zone_months


def zone_label_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's two label cuts and label counts."""
    return zones.zone_label_cuts(Stages(spark, folder).zone_months)


def zone_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Mean incident position of every zone."""
    return Stages(spark, folder).centres


def zone_poi_density(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor POIs within 500 m and 1 km of every zone centre."""
    return Stages(spark, folder).density


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's training table: zone-months with their zone's POI counts."""
    return Stages(spark, folder).model_table


def incidents_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents carrying their zone-month's count and risk label."""
    s = Stages(spark, folder)
    return zones.incidents_labelled(s.with_distance, s.zone_months)


def landmark_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model features of each scenario's named landmark."""
    s = Stages(spark, folder)
    return zones.landmark_features(s.raw.risk_scenarios, s.pois)


def distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of incident-to-POI distances per city."""
    return zones.numeric_profile(Stages(spark, folder).with_distance,
                                 "distance_to_nearest_poi_km", ["city"])


def distance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-city percentiles of incident-to-POI distance."""
    return reports.distance_quantiles_approx(Stages(spark, folder).with_distance)


def area_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly recorded counts of each totals city."""
    return reports.area_yearly_totals(Stages(spark, folder).area_totals)


def poi_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Raw POI features by tourism type, per city and overall."""
    return reports.poi_type_shares(Stages(spark, folder).raw.poi_features)


def label_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Balance of risk labels per city and overall."""
    return reports.label_shares(Stages(spark, folder).zone_months)


def incident_density_grid(spark: SparkSession, folder: str, city: str | None = None,
                          year: int | None = None, season: str | None = None,
                          cell_m: float = 250.0) -> DataFrame:
    """Clean incidents per 250 m grid cell (all cities, years and seasons by default)."""
    s = Stages(spark, folder)
    return reports.incident_density_grid(s.incidents, s.cities, city, year, season, cell_m)


def incident_heat_kernel(spark: SparkSession, folder: str, city: str | None = None,
                         year: int | None = None, season: str | None = None) -> DataFrame:
    """Kernel-smoothed incident heat surface (all cities, years and seasons by default)."""
    s = Stages(spark, folder)
    return reports.incident_heat_kernel(s.incidents, s.cities, city, year, season)


def category_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incident categories per city with counts and month range."""
    return reports.category_catalogue(Stages(spark, folder).incidents)


def named_attractions(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First twenty distinct named attractions per city in file order."""
    return reports.named_attractions(Stages(spark, folder).pois, n)


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per city and month published more than 60 days after the month."""
    return reports.late_rows_report(Stages(spark, folder).incidents)


def duplicate_incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy incident rows per city and month."""
    s = Stages(spark, folder)
    kept = cleaning.tag_incidents(s.raw.street_crimes, s.cities).filter(
        F.col("failed_rule").isNull())
    return reports.duplicate_incident_report(kept, RAW_COLUMNS["street_crimes"])


def attraction_incident_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many incidents surround every named attraction, of what kind and when."""
    s = Stages(spark, folder)
    return surroundings.attraction_incident_profile(s.pois, s.incidents)


def boundary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of what happens inside each mapped boundary the score covers."""
    s = Stages(spark, folder)
    return surroundings.boundary_coverage(s.raw.area_boundaries, s.raw.street_crimes, s.cities)
