"""Shared, lazily built stages of the batch chain for one folder of raw tables.

raw tables -> clean incidents / totals / POIs -> nearest-POI distance ->
zone-month table -> row scores -> city ranking.  Each stage is built at most
once per context so a query that needs several stages plans them once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vigilmap.operators import cleaning, reports, scoring, zones
from vigilmap.sources.tables import RawTables


class Stages:
    """Lazy stage graph over one folder of raw tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = RawTables(spark, folder)

    @cached_property
    def cities(self) -> DataFrame:
        return self.raw.city_profile

    @cached_property
    def incidents(self) -> DataFrame:
        return cleaning.clean_incidents(self.raw.street_crimes, self.cities)

    @cached_property
    def area_totals(self) -> DataFrame:
        return cleaning.clean_area_totals(self.raw.area_crime_totals, self.cities)

    @cached_property
    def pois(self) -> DataFrame:
        return cleaning.clean_pois(self.raw.poi_features, self.cities)

    @cached_property
    def with_distance(self) -> DataFrame:
        return zones.nearest_poi_distance(self.incidents, self.pois)

    @cached_property
    def zone_months(self) -> DataFrame:
        return zones.zone_month_features(self.with_distance)

    @cached_property
    def centres(self) -> DataFrame:
        return zones.zone_centres(self.incidents)

    @cached_property
    def density(self) -> DataFrame:
        return zones.zone_poi_density(self.centres, self.pois)

    @cached_property
    def model_table(self) -> DataFrame:
        return zones.model_table(self.zone_months, self.density)

    @cached_property
    def score_detail(self) -> DataFrame:
        reports.assert_lookups_valid(self.cities, self.raw.footfall, self.raw.severity_weights)
        return scoring.score_rows(self.zone_months, self.area_totals, self.cities,
                                  self.raw.severity_weights, self.raw.footfall)

    @cached_property
    def ranking(self) -> DataFrame:
        return scoring.city_ranking(self.score_detail)

    @cached_property
    def yearly(self) -> DataFrame:
        return scoring.yearly_trend(self.score_detail)
