"""Composite visitor vulnerability score (TVS): row scores, the city ranking,
trends, seasonality and forecasts.

Two scores exist on purpose.  The row score normalises frequency and severity
within each city and drives trends and street-network risk; the city score is
normalised across cities and is the published ranking.  Cross-city
statistics are computed on tiny per-city tables (one row per city) and joined
back, never with a window over the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.text import score_band, season_order
from vigilmap.operators.common import min_max_scaled

# Blend of the three normalised parts of the score.
DEFAULT_WEIGHTS = {"frequency": 0.4, "severity": 0.4, "footfall": 0.2}

SCORE_COLUMNS = ["city", "nation", "zone_code", "year", "month_number", "season", "category",
                 "crime_count", "severity_score", "inverse_footfall", "norm_crime_frequency",
                 "norm_severity_score", "norm_inverse_footfall", "tvs"]


def inverse_footfall(cities: DataFrame, footfall: DataFrame) -> DataFrame:
    """(city, trips, inverse_footfall) for every city; a city without a
    footfall row fails the job instead of scoring as null."""
    ff = footfall.select("city", F.col("annual_overnight_trips_millions").alias("trips"))
    out = cities.select("city").join(ff, "city", "left")
    trips = F.when(F.col("trips").isNull(),
                   F.raise_error(F.concat(F.lit("no footfall row for city "), F.col("city")))
                   ).otherwise(F.col("trips")).cast("double")
    return out.select("city", trips.alias("trips"), (F.lit(1.0) / trips).alias("inverse_footfall"))


def footfall_normalised(cities: DataFrame, footfall: DataFrame) -> DataFrame:
    """Each city's inverse footfall, min-max scaled over the cities."""
    inv = inverse_footfall(cities, footfall)
    w = Window.partitionBy()  # one row per city: a bounded dimension-sized table
    return inv.select("city", "trips", "inverse_footfall", min_max_scaled(
        F.col("inverse_footfall"), F.min("inverse_footfall").over(w),
        F.max("inverse_footfall").over(w)).alias("norm_inverse_footfall"))


def score_rows(zone_months: DataFrame, area_totals: DataFrame, cities: DataFrame,
               severity: DataFrame, footfall: DataFrame, min_totals_year: int = 2023,
               weights: dict | None = None) -> DataFrame:
    """Score every zone-month (point cities) and every recent totals row.

    severity_score is the weight of the row's (most common) category for the
    city's nation; frequency and severity are min-max scaled within each city,
    inverse footfall over all rows together."""
    wts = {**DEFAULT_WEIGHTS, **(weights or {})}
    point = zone_months.select("city", "zone_code", "year", "month_number", "season",
                               F.col("most_common_category").alias("category"),
                               F.col("crime_count").cast("double").alias("crime_count"))
    totals = (area_totals.filter(F.col("year") >= min_totals_year)
              .select("city", "year", "category", F.col("crime_count").cast("double")))
    rows = point.unionByName(totals, allowMissingColumns=True)
    nation = cities.select("city", "nation")
    weights_dim = severity.select("nation", "category",
                                          F.col("weight").alias("severity_score")).distinct()
    scored_cities = rows.select("city").distinct().join(nation, "city")
    inv = inverse_footfall(scored_cities.select("city"), footfall)
    # Global scaling of the per-city inverse footfall over the cities present.
    w_all = Window.partitionBy()
    inv = inv.select("city", "inverse_footfall", min_max_scaled(
        F.col("inverse_footfall"), F.min("inverse_footfall").over(w_all),
        F.max("inverse_footfall").over(w_all)).alias("norm_inverse_footfall"))
    df = (rows.join(nation, "city", "left")
          .join(weights_dim, ["nation", "category"], "left")
          .join(F.broadcast(inv), "city", "left"))
    per_city = df.groupBy("city").agg(
        F.min("crime_count").alias("_cmin"), F.max("crime_count").alias("_cmax"),
        F.min("severity_score").alias("_smin"), F.max("severity_score").alias("_smax"))
    df = df.join(per_city, "city")
    df = (df.withColumn("norm_crime_frequency",
                        min_max_scaled(F.col("crime_count"), F.col("_cmin"), F.col("_cmax")))
          .withColumn("norm_severity_score",
                      min_max_scaled(F.col("severity_score").cast("double"),
                                     F.col("_smin").cast("double"), F.col("_smax").cast("double"))))
    tvs = (F.lit(wts["frequency"]) * F.col("norm_crime_frequency")
           + F.lit(wts["severity"]) * F.col("norm_severity_score")
           + F.lit(wts["footfall"]) * F.col("norm_inverse_footfall"))
    return df.withColumn("tvs", tvs).select(*SCORE_COLUMNS)


def city_ranking(detail: DataFrame, weights: dict | None = None) -> DataFrame:
    """The published ranking: city totals normalised across cities and blended.

    weighted_avg_severity keeps unweighted rows in the denominator."""
    wts = {**DEFAULT_WEIGHTS, **(weights or {})}
    n, s = F.col("crime_count"), F.col("severity_score")
    per_city = detail.groupBy("city").agg(
        F.sum(n).alias("total_crime_count"),
        F.coalesce(F.sum(F.when(n.isNotNull() & s.isNotNull(), n * s)), F.lit(0.0)).alias("_num"),
        F.sum(n).alias("_den"),
        F.first("inverse_footfall", ignorenulls=True).alias("inverse_footfall"))
    per_city = per_city.withColumn("weighted_avg_severity", F.try_divide("_num", "_den"))
    w = Window.partitionBy()  # one row per city
    def scaled(c):
        return min_max_scaled(F.col(c), F.min(c).over(w), F.max(c).over(w))
    out = per_city.select(
        "city", "total_crime_count", "weighted_avg_severity", "inverse_footfall",
        scaled("total_crime_count").alias("norm_crime_frequency"),
        scaled("weighted_avg_severity").alias("norm_severity"),
        scaled("inverse_footfall").alias("norm_inverse_footfall"))
    out = out.withColumn("city_level_tvs",
                         F.lit(wts["frequency"]) * F.col("norm_crime_frequency")
                         + F.lit(wts["severity"]) * F.col("norm_severity")
                         + F.lit(wts["footfall"]) * F.col("norm_inverse_footfall"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("city_level_tvs"), "city"))
    return out.select(rank.cast("int").alias("rank"), "city", "total_crime_count",
                      "weighted_avg_severity", "inverse_footfall", "norm_crime_frequency",
                      "norm_severity", "norm_inverse_footfall", "city_level_tvs",
                      score_band(F.col("city_level_tvs")).alias("score_band"))


def score_summary(detail: DataFrame) -> DataFrame:
    """Mean, highest and lowest row score per city (not the ranking)."""
    return detail.groupBy("city").agg(F.avg("tvs").alias("average_tvs"),
                                      F.max("tvs").alias("max_tvs"),
                                      F.min("tvs").alias("min_tvs"))


def score_extremes(ranking: DataFrame) -> DataFrame:
    """Number of ranked cities and the highest and lowest one (ties to the
    alphabetically first city; cities without a score are only counted)."""
    t = F.col("city_level_tvs")
    return ranking.agg(
        F.count(F.lit(1)).alias("cities"),
        F.min(F.when(t.isNotNull(), F.struct((-t).alias("k"), F.col("city").alias("c")))).alias("_hi"),
        F.min(F.when(t.isNotNull(), F.struct(t.alias("k"), F.col("city").alias("c")))).alias("_lo"),
    ).select("cities", F.col("_hi.c").alias("highest_city"), (-F.col("_hi.k")).alias("highest_tvs"),
             F.col("_lo.c").alias("lowest_city"), F.col("_lo.k").alias("lowest_tvs"))


def yearly_trend(detail: DataFrame) -> DataFrame:
    """Unweighted mean row score per city and year, with row and scored counts."""
    return detail.groupBy("city", "year").agg(
        F.avg("tvs").alias("mean_tvs"), F.count(F.lit(1)).alias("row_count"),
        F.count("tvs").alias("scored"))


def seasonal_profile(detail: DataFrame) -> DataFrame:
    """Mean row score per city and season in calendar order."""
    return (detail.filter(F.col("season").isNotNull())
            .groupBy("city", "season").agg(F.avg("tvs").alias("mean_tvs"))
            .select("city", "season", season_order(F.col("season")).alias("season_order"),
                    "mean_tvs"))


def season_calendar(detail: DataFrame) -> DataFrame:
    """Year by season grid of mean row scores per city (null for empty cells)."""
    return (detail.filter(F.col("season").isNotNull())
            .groupBy("city", "year")
            .pivot("season", ["winter", "spring", "summer", "autumn"])
            .agg(F.avg("tvs"))
            .select("city", "year", "winter", "spring", "summer", "autumn"))


def trend_fit(yearly: DataFrame) -> DataFrame:
    """Least-squares line through each city's yearly means (two points at least).

    r2 is the squared Pearson correlation, null for a constant series (which is
    then not judged weak)."""
    pts = yearly.filter(F.col("mean_tvs").isNotNull()).select(
        "city", F.col("year").cast("double").alias("x"), F.col("mean_tvs").alias("y"))
    agg = pts.groupBy("city").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"), (F.max("y") > F.min("y")).alias("_varies"))
    # A constant series is tested exactly: its computed variance may be a
    # rounding residue rather than 0.
    r2 = F.when(F.col("_varies"),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    slope = F.col("slope")
    return (agg.filter(F.col("points") >= 2)
            .withColumn("r2", r2)
            .select("city", "points", "slope", "intercept", "r2",
                    F.when(slope > 0, "rising").when(slope < 0, "falling")
                    .otherwise("flat").alias("direction"),
                    F.coalesce(F.col("r2") < 0.5, F.lit(False)).alias("weak")))


def score_forecast(yearly: DataFrame, fit: DataFrame, years_ahead: int = 3) -> DataFrame:
    """last actual + slope * k for k = 1..h, clipped to [0, 1]; intercept unused."""
    if not 1 <= years_ahead <= 5:
        raise ValueError("years_ahead must be between 1 and 5")
    last = (yearly.filter(F.col("mean_tvs").isNotNull())
            .groupBy("city").agg(F.max(F.struct("year", "mean_tvs")).alias("_l"))
            .select("city", F.col("_l.year").alias("last_year"),
                    F.col("_l.mean_tvs").alias("last_tvs")))
    steps = last.join(fit.select("city", "slope"), "city").withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(years_ahead))))
    fc = F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                                        F.col("last_tvs") + F.col("slope") * F.col("step")))
    return steps.select("city", F.col("step").cast("int"),
                        (F.col("last_year") + F.col("step")).cast("int").alias("year"),
                        fc.alias("forecast_tvs"))
