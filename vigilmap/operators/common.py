"""Small shared helpers for operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables (cities, weights, footfall) carry no broadcast hints: the
# planner broadcasts them from their measured size (autoBroadcastJoinThreshold,
# re-checked at run time by adaptive execution) and falls back to a shuffle
# join when a side turns out large.


def min_max_scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); 0 for every non-null x when max == min; null stays null."""
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(hi == lo, F.lit(0.0)) \
        .otherwise((x - lo) / (hi - lo))


def c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x
