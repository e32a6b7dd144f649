"""Queries over the composite visitor vulnerability score."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilmap.operators import reports, scoring, zones
from vigilmap.plans.context import Stages
from vigilmap.session import work_root


def score_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level score of every zone-month and recent totals row."""
    return Stages(spark, folder).score_detail


def city_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The published city ranking by globally normalised city score."""
    return Stages(spark, folder).ranking


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, highest and lowest row score per city."""
    return scoring.score_summary(Stages(spark, folder).score_detail)


def score_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ranked cities and the highest and lowest one."""
    return scoring.score_extremes(Stages(spark, folder).ranking)


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean row score per city and year."""
    return Stages(spark, folder).yearly


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean row score per city and season."""
    return scoring.seasonal_profile(Stages(spark, folder).score_detail)


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Year by season grid of mean row scores."""
    return scoring.season_calendar(Stages(spark, folder).score_detail)


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line trend of each city's yearly mean score."""
    return scoring.trend_fit(Stages(spark, folder).yearly)


def score_forecast(spark: SparkSession, folder: str, years_ahead: int = 3) -> DataFrame:
    """Yearly mean score projected from the last actual value and the slope."""
    s = Stages(spark, folder)
    return scoring.score_forecast(s.yearly, scoring.trend_fit(s.yearly), years_ahead)


def footfall_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's scaled inverse-footfall exposure."""
    s = Stages(spark, folder)
    return scoring.footfall_normalised(s.cities, s.raw.footfall)


def score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of row scores per city."""
    return zones.numeric_profile(Stages(spark, folder).score_detail, "tvs", ["city"])


def boundary_score_export(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary polygons with their city's published score and band, also
    written once as GeoJSON features (one per line, score as a property)
    under the shared work folder's ``exports``."""
    from vigilmap.plans.models import fingerprint
    from vigilmap.session import work_root
    from vigilmap.sources.published import PublishedFolders
    from vigilmap.sources.sinks import write_geojson_lines
    s = Stages(spark, folder)
    out = reports.boundary_scores(s.raw.area_boundaries, s.ranking, s.cities)
    key = f"boundary-features-{fingerprint(out)}"
    PublishedFolders(spark, f"{work_root(spark)}/exports").get_or_publish(
        key, lambda path: write_geojson_lines(out, path, "geometry_type", "coordinates",
                                              ["city", "city_level_tvs", "score_band"]))
    return out


def ranking_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The published city ranking as it stood at the end of every year (UTC),
    from the incidents published until then, and how each city moved.

    The ranking takes from the POIs only which cities have any, so no distance
    is worked out here."""
    s = Stages(spark, folder)
    work_root(spark)
    reports.assert_lookups_valid(s.cities, s.raw.footfall, s.raw.severity_weights)
    incidents = (s.incidents.join(s.pois.select("city").distinct(), "city", "left_semi")
                 .select("city", "zone_code", "zone_name", "year", "month_number", "season", "category",
                         F.unix_seconds("ingested_at").alias("published"),
                         F.lit(None).cast("double").alias("distance_to_nearest_poi_km")).checkpoint())
    published = F.unix_seconds("ingested_at")
    span = s.raw.street_crimes.agg(F.min(published), F.max(published)).first()
    years = [datetime.fromtimestamp(t, timezone.utc).year for t in span if t is not None]

    def standing(year: int) -> DataFrame:
        end = int(datetime(year + 1, 1, 1, tzinfo=timezone.utc).timestamp())
        rows = scoring.score_rows(zones.zone_month_features(incidents.filter(F.col("published") < end)),
                                  s.area_totals, s.cities, s.raw.severity_weights, s.raw.footfall)
        return scoring.city_ranking(rows).select(F.lit(year).alias("as_of_year"), "city", "rank", "city_level_tvs")

    if not years:  # nothing was ever published
        return spark.createDataFrame([], "as_of_year int, city string, rank int, city_level_tvs double, "
                                         "rank_change int, tvs_change double")
    ranked = reduce(DataFrame.unionByName, map(standing, range(years[0], years[1] + 1))).checkpoint()
    before = ranked.select((F.col("as_of_year") + 1).alias("as_of_year"), "city",
                           F.col("rank").alias("_rank"), F.col("city_level_tvs").alias("_tvs"))
    return ranked.join(before, ["as_of_year", "city"], "left").select(
        "as_of_year", "city", "rank", "city_level_tvs", (F.col("_rank") - F.col("rank")).alias("rank_change"),
        (F.col("city_level_tvs") - F.col("_tvs")).alias("tvs_change"))
