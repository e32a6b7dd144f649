"""Great-circle geometry as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Eight compass points clockwise from north, indexed by floor((b + 22.5) / 45) mod 8.
COMPASS_POINTS = ["north", "northeast", "east", "southeast",
                  "south", "southwest", "west", "northwest"]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km: 2R asin(sqrt(min(1, a))).

    ``a`` is capped at 1 so rounding never pushes ``asin`` out of its domain
    (which would give NaN, and NaN sorts above every number in Spark).
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial bearing from point 1 to point 2, in [0, 360)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    x = F.sin(dl) * F.cos(p2)
    y = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    return F.pmod(F.degrees(F.atan2(x, y)), F.lit(360.0))


def compass_point(bearing) -> Column:
    """Name of the nearest of the eight compass points."""
    idx = F.pmod(F.floor((_c(bearing) + F.lit(22.5)) / F.lit(45.0)), F.lit(8)).cast("int")
    return F.element_at(F.array(*[F.lit(p) for p in COMPASS_POINTS]), idx + 1)


def turn_angle(previous_bearing, bearing) -> Column:
    """Signed turn in (-180, 180]-ish: ((b - prev + 180) mod 360) - 180, with a
    non-negative modulo so that 350 -> 10 is +20 rather than -340."""
    return F.pmod(_c(bearing) - _c(previous_bearing) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def turn_phrase(angle) -> Column:
    """Instruction verb for a turn angle; positive angles turn right."""
    a = _c(angle)
    return (F.when(F.abs(a) <= 20, F.lit("Continue straight"))
            .when((a > 20) & (a <= 45), F.lit("Turn slightly right"))
            .when((a > 45) & (a <= 135), F.lit("Turn right"))
            .when((a > 135) | (a < -135), F.lit("Make a sharp turn / U-turn"))
            .when((a >= -45) & (a < -20), F.lit("Turn slightly left"))
            .otherwise(F.lit("Turn left")))
