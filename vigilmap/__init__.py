"""vigilmap: location-risk analytics on Apache Spark.

Turns street-level incident records, yearly area totals, tourism points of
interest and walking street networks into clean tables, spatial features,
composite visitor-risk scores, trends and forecasts, risk classifiers and
risk-weighted walking routes with turn-by-turn directions.  Every operator is
a DataFrame transformation (or an MLlib pipeline) that runs over all cities at
once; cities, weights and thresholds are data or arguments, never loops.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
