"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from vigilmap.plans import incidents, network, scores
from vigilmap.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "clean_incidents": incidents.clean_incidents,
    "cleaning_funnel": incidents.cleaning_funnel,
    "clean_area_totals": incidents.clean_area_totals,
    "validate_lookups": incidents.validate_lookups,
    "zone_month_counts": incidents.zone_month_counts,
    "zone_centres": incidents.zone_centres,
    "category_catalogue": incidents.category_catalogue,
    "late_rows_report": incidents.late_rows_report,
    "duplicate_incident_report": incidents.duplicate_incident_report,
    "area_yearly_totals": incidents.area_yearly_totals,
    "clean_pois": incidents.clean_pois,
    "incident_nearest_poi": incidents.incident_nearest_poi,
    "zone_month_features": incidents.zone_month_features,
    "score_detail": scores.score_detail,
    "city_risk_ranking": scores.city_risk_ranking,
    "score_summary": scores.score_summary,
    "yearly_trend": scores.yearly_trend,
    "seasonal_profile": scores.seasonal_profile,
    "trend_fit": scores.trend_fit,
    "score_forecast": scores.score_forecast,
    "zone_label_cuts": incidents.zone_label_cuts,
    "zone_poi_density": incidents.zone_poi_density,
    "model_table": incidents.model_table,
    "footfall_normalised": scores.footfall_normalised,
    "score_extremes": scores.score_extremes,
    "incident_density_grid": incidents.incident_density_grid,
    "ingest_street_network": network.ingest_street_network,
    "edge_street_labels": network.edge_street_labels,
    "edge_bearings": network.edge_bearings,
    "clip_network": network.clip_network,
    "zone_risk_lookup": network.zone_risk_lookup,
    "node_risk": network.node_risk,
    "network_risk": network.network_risk,
    "network_summary": network.network_summary,
    "snap_route_ends": network.snap_route_ends,
    "attraction_neighbour_pairs": network.attraction_neighbour_pairs,
    "named_attractions": incidents.named_attractions,
    "poi_type_shares": incidents.poi_type_shares,
    "label_shares": incidents.label_shares,
    "landmark_resolution": network.landmark_resolution,
    "weight_coverage": incidents.weight_coverage,
    "incidents_labelled": incidents.incidents_labelled,
    "landmark_features": incidents.landmark_features,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, small_folder, name):
    con = duck(small_folder)
    assert_same(QUERIES[name](spark, small_folder), con, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", ["clean_incidents", "cleaning_funnel", "zone_month_features",
                                  "city_risk_ranking", "duplicate_incident_report",
                                  "landmark_resolution", "snap_route_ends", "clean_pois",
                                  "landmark_features", "weight_coverage"])
def test_odd_rows_match_reference_sql(spark, name):
    from conftest import data_root
    folder = str(data_root() / "odd")
    assert_same(QUERIES[name](spark, folder), duck(folder), REFERENCE_SQL[name])
