"""Column-level functions: every one is a native Spark expression (no UDF),
so it stays inside whole-stage code generation."""

from vigilmap.functions.geo import (bearing_deg, compass_point, haversine_km,
                                    turn_angle, turn_phrase)
from vigilmap.functions.text import (category_slug, display_key, score_band,
                                     season_of_month, season_order, street_label)
from vigilmap.functions.geometry import representative_point

__all__ = [
    "bearing_deg", "compass_point", "haversine_km", "turn_angle", "turn_phrase",
    "category_slug", "display_key", "score_band", "season_of_month", "season_order",
    "street_label", "representative_point",
]
