"""GeoJSON geometry helpers as array expressions (no JSON parser per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def positions(coordinates_json) -> Column:
    """All positions of a GeoJSON coordinates text as array<array<double>>.

    Every innermost bracket ``[x, y(, z)]`` is one position, whatever the
    nesting depth (Point, LineString, Polygon rings, MultiPolygon parts)."""
    inner = F.regexp_extract_all(_c(coordinates_json), F.lit(r"\[([^\[\]]+)\]"), 1)
    return F.transform(inner, lambda p: F.transform(F.split(p, ","),
                                                    lambda v: F.trim(v).cast("double")))


def representative_point(geometry_type, coordinates_json) -> Column:
    """Struct(lon, lat) standing for a geometry.

    A Point is its own first two values; any other shape is the plain mean of
    every listed position (a ring's closing vertex counts again, holes are
    included); altitude values are ignored.  GeometryCollection, missing
    coordinates and empty shapes give null.
    """
    pos = positions(coordinates_json)
    n = F.size(pos)
    sum_x = F.aggregate(pos, F.lit(0.0), lambda acc, p: acc + F.element_at(p, 1))
    sum_y = F.aggregate(pos, F.lit(0.0), lambda acc, p: acc + F.element_at(p, 2))
    ok = (_c(geometry_type) != "GeometryCollection") & _c(coordinates_json).isNotNull() & (n > 0)
    return F.when(ok, F.struct((sum_x / n).alias("lon"), (sum_y / n).alias("lat")))
