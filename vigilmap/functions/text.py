"""Text, calendar and banding expressions shared by cleaning and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar order of seasons.
SEASONS = ["winter", "spring", "summer", "autumn"]

# Highway tags that a walker reads as a footpath when the edge has no name.
FOOTPATH_TAGS = ["footway", "path", "pedestrian", "steps", "track"]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_ws(text) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def category_slug(text) -> Column:
    """Category key: stripped, lower-cased, every space a hyphen.

    Punctuation is kept and hyphens are not collapsed, so
    'Crimes: Group 5: Drugs - Supply' becomes 'crimes:-group-5:-drugs---supply'.
    """
    return F.translate(F.lower(strip_ws(text)), " ", "-")


def display_key(text) -> Column:
    """Case-insensitive join key for display names: stripped and lower-cased.

    (Equivalent to comparing title-cased names, without relying on a
    particular title-casing rule around hyphens.)"""
    return F.lower(strip_ws(text))


def season_of_month(month_number) -> Column:
    """12, 1, 2 winter; 3-5 spring; 6-8 summer; 9-11 autumn."""
    m = _c(month_number)
    return (F.when(m.isin(12, 1, 2), F.lit("winter"))
            .when(m.between(3, 5), F.lit("spring"))
            .when(m.between(6, 8), F.lit("summer"))
            .when(m.between(9, 11), F.lit("autumn")))


def season_order(season) -> Column:
    """1 winter, 2 spring, 3 summer, 4 autumn."""
    return F.array_position(F.array(*[F.lit(s) for s in SEASONS]), _c(season)).cast("int")


def score_band(tvs) -> Column:
    """'high' from 0.45, 'medium' from 0.25, otherwise 'low' (null stays null)."""
    t = _c(tvs)
    return (F.when(t >= 0.45, F.lit("high")).when(t >= 0.25, F.lit("medium"))
            .when(t.isNotNull(), F.lit("low")))


def street_label(name, highway) -> Column:
    """Street label of an edge: its first name, else 'a footpath' for footpath-like
    first highway tags, else 'an unnamed road'."""
    first_name = F.when(F.size(_c(name)) > 0, F.element_at(_c(name), 1))
    first_tag = F.when(F.size(_c(highway)) > 0, F.element_at(_c(highway), 1))
    return F.coalesce(
        first_name,
        F.when(first_tag.isin(*FOOTPATH_TAGS), F.lit("a footpath")),
        F.lit("an unnamed road"))
