"""Access to the raw input tables.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Columns are selected by name, never by position, so a file that orders its
columns differently still reads correctly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Columns each raw table must provide, selected by name.
RAW_COLUMNS = {
    "street_crimes": ["crime_id", "month", "reported_by", "falls_within", "longitude",
                      "latitude", "location", "lsoa_code", "lsoa_name", "crime_type",
                      "last_outcome_category", "context", "source_file", "ingested_at"],
    "poi_features": ["poi_ref", "source_file", "feature_id", "name", "tourism", "geometry"],
    "route_requests": ["request_id", "city", "start_name", "end_name", "start_lat",
                       "start_lon", "end_lat", "end_lon", "avoid_risk", "risk_penalty",
                       "requested_at"],
    "risk_scenarios": ["scenario_id", "city", "year", "month", "category", "landmark",
                       "avg_distance_km", "min_distance_km", "poi_count_500m",
                       "poi_count_1km", "submitted_at"],
    "city_profile": ["city", "display_name", "nation", "source_key", "min_lat", "min_lon",
                     "max_lat", "max_lon", "hub_lat", "hub_lon"],
    "footfall": ["city", "annual_overnight_trips_millions", "data_year", "source"],
    "severity_weights": ["nation", "category", "weight"],
    "area_crime_totals": ["feature_code", "feature_name", "date_code", "measurement",
                          "units", "crime_or_offence", "value"],
    "area_boundaries": ["city", "geometry"],
    "street_nodes": ["node_id", "city", "y", "x", "street_count", "highway"],
    "street_edges": ["u", "v", "key", "city", "length", "name", "highway", "oneway"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table by name, keeping only its declared columns (by name)."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cols = RAW_COLUMNS.get(name)
    return df.select(*cols) if cols else df


@dataclass
class RawTables:
    """Lazy handle on a folder of raw tables; each attribute read is a new scan
    (Catalyst prunes columns and pushes filters into it)."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
