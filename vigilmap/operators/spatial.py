"""Exact spatial joins on a lat/lon grid: k-nearest neighbours and radius counts.

Catalyst has no spatial join, so both are equi-joins on grid cells followed by
an exact haversine filter.  There is no distance cap: the nearest search
grows the cell size level by level (doubling) for the points it could not
settle, so the result equals a brute-force scan while almost every point is
settled at the first, finest level.

Cell sizes are derived from a *guaranteed radius* g: latitude cells are g/R
radians tall and longitude cells are asin(sin(g/R) / cos(phi_max)) wide, where
phi_max is the largest |latitude| in the group.  Any target outside the 3 x 3
block around a point's cell is then farther than g from the point, so a
candidate within g is provably the true neighbour.  (Groups are assumed not
to straddle the antimeridian.)
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigilmap.functions.geo import EARTH_RADIUS_KM, haversine_km
from vigilmap.session import ship_with_tasks, work_root

BLOCK = 128  # neighbouring positions that are compared with a circle at once
BLOCKS_AT_ONCE = 32
POINTS_PER_TASK = 8192


def _offsets():
    """The 3 x 3 block of cell offsets around a cell."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def _group_geometry(points: DataFrame, targets: DataFrame, by: list[str],
                    min_start_km: float = 0.05) -> DataFrame:
    """Per group: number of targets, the largest |latitude| of either side, and
    a starting guaranteed radius near the typical target spacing
    (sqrt(extent area / targets)), so most points settle at the first level."""
    p = points.groupBy(*by).agg(F.max(F.abs("_plat")).alias("_pmax"))
    t = targets.groupBy(*by).agg(
        F.max(F.abs("_tlat")).alias("_tmax"), F.count(F.lit(1)).alias("_ntargets"),
        ((F.max("_tlat") - F.min("_tlat")) * F.lit(math.pi / 180 * EARTH_RADIUS_KM)).alias("_h"),
        ((F.max("_tlon") - F.min("_tlon")) * F.lit(math.pi / 180 * EARTH_RADIUS_KM)
         * F.cos(F.radians(F.avg("_tlat")))).alias("_wd"))
    spacing = F.sqrt(F.greatest(F.col("_h"), F.lit(min_start_km))
                     * F.greatest(F.col("_wd"), F.lit(min_start_km)) / F.col("_ntargets"))
    return (t.join(p, by, "inner")
            .select(*by, "_ntargets", F.greatest("_pmax", "_tmax").alias("_phimax"),
                    F.greatest(F.lit(min_start_km), 2 * spacing).alias("_g0")))


def _cells(geo: DataFrame, level: int | None = None, g_km: float | None = None) -> DataFrame:
    """Cell sizes (degrees) and the guaranteed radius (km) per group, for the
    group's starting radius doubled ``level`` times, or a fixed ``g_km``."""
    g = F.lit(g_km) if g_km is not None else F.col("_g0") * F.lit(float(2 ** level))
    ang = g / F.lit(EARTH_RADIUS_KM)
    cosphi = F.cos(F.radians("_phimax"))
    lon_rad = F.asin(F.least(F.lit(1.0), F.sin(F.least(ang, F.lit(math.pi / 2))) / cosphi))
    guarantee = F.least(g, F.lit(EARTH_RADIUS_KM) * F.asin(
        F.least(F.lit(1.0), cosphi * F.sin(lon_rad))))
    return geo.select("*", F.degrees(ang).alias("_clat"), F.degrees(lon_rad).alias("_clon"),
                      guarantee.alias("_guarantee"))


def _prep(df: DataFrame, by: list[str], key: str, lat: str, lon: str, prefix: str) -> DataFrame:
    return df.select(*by, F.col(key).alias(f"_{prefix}id"), F.col(lat).alias(f"_{prefix}lat"),
                     F.col(lon).alias(f"_{prefix}lon"))


def knn(points: DataFrame, targets: DataFrame, *, by: list[str], point_key: str,
        target_key: str, k: int = 1, exclude_self: bool = False,
        point_lat: str = "lat", point_lon: str = "lon",
        target_lat: str = "lat", target_lon: str = "lon",
        max_levels: int = 40) -> DataFrame:
    """Exact k nearest targets of every point within the same ``by`` group.

    Returns ``by + [point_key, target_key, 'distance_km', 'rank']`` with
    rank 1..k ordered by (distance, target key).  ``points`` must have unique
    ``point_key`` values per group; feed distinct coordinates for big inputs.
    Points of a group without targets (or with fewer than k) get as many rows
    as there are targets.  With ``exclude_self`` a point never matches the
    target with its own key.
    """
    work_root(points.sparkSession)
    P = _prep(points, by, point_key, point_lat, point_lon, "p").filter(
        F.col("_plat").isNotNull() & F.col("_plon").isNotNull()).checkpoint()  # read at every level
    T = _prep(targets, by, target_key, target_lat, target_lon, "t").filter(
        F.col("_tlat").isNotNull() & F.col("_tlon").isNotNull()).checkpoint()
    geo = _group_geometry(P, T, by).persist()
    others = F.col("_ntargets") - F.lit(1 if exclude_self else 0)
    pending = P.join(F.broadcast(geo.filter(others > 0).select(*by)), by, "left_semi")
    n_pending = pending.count()
    keys = by + ["_pid"]
    results = []
    cached = [geo]
    level = 0
    while True:
        cells = F.broadcast(_cells(geo, level=level))
        Pc = (pending.join(cells, by)
              .withColumn("_cx", F.floor(F.col("_plon") / F.col("_clon")))
              .withColumn("_cy", F.floor(F.col("_plat") / F.col("_clat")))
              .withColumn("_o", F.explode(_offsets()))
              .select(*by, "_pid", "_plat", "_plon", "_guarantee", "_ntargets",
                      (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                      (F.col("_cy") + F.col("_o.dy")).alias("_cy")))
        Tc = (T.join(cells.select(*by, "_clat", "_clon"), by)
              .select(*by, "_tid", "_tlat", "_tlon",
                      F.floor(F.col("_tlon") / F.col("_clon")).alias("_cx"),
                      F.floor(F.col("_tlat") / F.col("_clat")).alias("_cy")))
        cand = Pc.join(Tc, by + ["_cx", "_cy"]).withColumn(
            "_d", haversine_km("_plat", "_plon", "_tlat", "_tlon"))
        if exclude_self:
            cand = cand.filter(F.col("_pid") != F.col("_tid"))
        if k == 1:
            best = cand.groupBy(*keys).agg(
                F.min(F.struct("_d", "_tid")).alias("_b"), F.count(F.lit(1)).alias("_n"),
                F.first("_guarantee").alias("_g"), F.first("_ntargets").alias("_nt"))
            top = best.select(*keys, F.col("_b._tid").alias("_tid"),
                              F.col("_b._d").alias("_d"), F.lit(1).alias("_rank"),
                              F.col("_b._d").alias("_dk"), F.lit(1).alias("_got"),
                              "_n", "_g", "_nt")
        else:
            w = Window.partitionBy(*keys).orderBy("_d", "_tid")
            ranked = cand.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
            counts = cand.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                             F.first("_guarantee").alias("_g"),
                                             F.first("_ntargets").alias("_nt"))
            kth = ranked.groupBy(*keys).agg(F.max("_d").alias("_dk"),
                                            F.count(F.lit(1)).alias("_got"))
            top = ranked.select(*keys, "_tid", "_d", "_rank").join(kth, keys).join(counts, keys)
        settled = ((F.col("_got") >= k) & (F.col("_dk") <= F.col("_g"))) | \
                  (F.col("_n") >= F.col("_nt") - F.lit(1 if exclude_self else 0))
        done = top.withColumn("_ok", settled).persist()
        cached.append(done)
        n_done = done.filter(F.col("_ok") & (F.col("_rank") == 1)).count()
        results.append(done.filter(F.col("_ok")).select(*keys, "_tid", "_d", "_rank"))
        if n_done >= n_pending:
            break
        level += 1
        if level >= max_levels:
            raise RuntimeError("nearest-neighbour search did not settle every point")
        pending = pending.join(done.filter(F.col("_ok")).select(*keys).distinct(), keys,
                               "left_anti")
        pending = pending.checkpoint() if level % 4 == 0 else pending.persist()
        cached.append(pending)
        n_pending -= n_done
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    # The answer is written to the shared checkpoint folder: downstream plans
    # then start from a short lineage instead of repeating every level.
    out = out.select(*by, F.col("_pid").alias(point_key), F.col("_tid").alias(target_key),
                     F.col("_d").alias("distance_km"),
                     F.col("_rank").cast("int").alias("rank")).checkpoint()
    for frame in cached:
        frame.unpersist()
    return out


def _blocks(places: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the places in which neighbours stand together, their positions
    on the unit sphere in that order, and the middle and radius of each BLOCK."""
    lat, lon = places["_lat"].to_numpy(float), places["_lon"].to_numpy(float)
    strip = BLOCK * math.ceil(math.sqrt(len(lat) / BLOCK))
    rank = np.empty(len(lat), np.int64)
    rank[np.argsort(lat, kind="stable")] = np.arange(len(lat))
    order = np.lexsort((lon, rank // strip))
    lat, lon = np.radians(lat[order]), np.radians(lon[order])
    at = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    first = np.arange(0, len(lat), BLOCK)
    middle = np.add.reduceat(at, first, axis=1) / np.diff(first, append=len(lat))
    away = np.sqrt(((at - np.repeat(middle, BLOCK, axis=1)[:, :len(lat)]) ** 2).sum(0))
    return order, at, middle, np.maximum.reduceat(away, first)


def _sums_around(points: pd.DataFrame, targets: pd.DataFrame, radii_km: list[float]) -> np.ndarray:
    """For every radius and point, the sums of the counts of all targets within it.

    Distances are straight lines through the sphere.  A block of targets that
    lies wholly inside or outside the circles of a block of points is added or
    left out at once, so only those on the edge of a circle are measured."""
    counts = np.array(targets["_counts"].tolist(), float).reshape(len(targets), -1)
    (order, p, p_mid, p_size), (t_order, t, t_mid, t_size) = _blocks(points), _blocks(targets)
    counts = counts[t_order]
    whole = np.add.reduceat(counts, np.arange(0, len(counts), BLOCK))
    found = np.zeros((len(radii_km), len(points), counts.shape[1]))
    reach = 2 * np.sin(np.array(radii_km) / (2 * EARTH_RADIUS_KM))
    for block in range(len(p_size)):
        mine = slice(block * BLOCK, (block + 1) * BLOCK)
        apart = np.sqrt(((t_mid - p_mid[:, [block]]) ** 2).sum(0))
        spread = (t_size + p_size[block]) * (1 + 1e-9) + 1e-12
        inside = apart + spread <= reach[:, None]
        on_edge = ~inside & (apart - spread <= reach[:, None])
        found[:, mine] += (inside @ whole)[:, None]
        measured = np.flatnonzero(on_edge.any(0))
        for some in np.split(measured, range(BLOCKS_AT_ONCE, len(measured), BLOCKS_AT_ONCE)):
            rows = (some[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(counts)]
            squared = sum((a[mine, None] - b[rows]) ** 2 for a, b in zip(p, t))
            for k, r in enumerate(reach):
                near = (squared <= r * r) & on_edge[k, rows // BLOCK]
                found[k, mine] += near.astype(float) @ counts[rows]
    result = np.empty_like(found)
    result[:, order] = found
    return result


ship_with_tasks(__name__)


def sums_within(points: DataFrame, targets: DataFrame, *, by: list[str], radii_km: dict[str, float], counts: str,
                keep: tuple[str, ...] = (), point_lat: str = "lat", point_lon: str = "lon",
                target_lat: str = "lat", target_lon: str = "lon") -> DataFrame:
    """The group, ``keep`` columns and position of every point with, for each
    named radius, the sums of the ``counts`` arrays (whole numbers, all of one
    length) of the targets of its group within it.  Points without targets
    around them may be missing.

    Points meet the targets of the 3 x 3 block around their cell; the points of
    a full cell are dealt to several tasks."""
    P = (points.select(*by, *keep, F.col(point_lat).alias("_plat"), F.col(point_lon).alias("_plon"))
         .filter(F.col("_plat").isNotNull() & F.col("_plon").isNotNull()))
    T = (targets.select(*by, F.col(target_lat).alias("_tlat"), F.col(target_lon).alias("_tlon"),
                        F.col(counts).alias("_counts"))
         .filter(F.col("_tlat").isNotNull() & F.col("_tlon").isNotNull()))
    cells = _cells(_group_geometry(P, T, by), g_km=max(radii_km.values()) * (1 + 1e-9)).select(*by, "_clat", "_clon")
    cell = [*by, "_cx", "_cy"]
    P = (P.join(cells, by).withColumn("_cx", F.floor(F.col("_plon") / F.col("_clon")))
         .withColumn("_cy", F.floor(F.col("_plat") / F.col("_clat"))).drop("_clat", "_clon"))
    parts = P.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / POINTS_PER_TASK).alias("_parts"))
    P = (P.join(parts, cell).withColumn("_part", F.pmod(F.xxhash64("_plat", "_plon"), F.col("_parts")))
         .select(*cell, "_part", *keep, F.col("_plat").alias("_lat"), F.col("_plon").alias("_lon")))
    T = (T.join(cells, by).withColumn("_o", F.explode(_offsets()))
         .withColumn("_cx", F.floor(F.col("_tlon") / F.col("_clon")) + F.col("_o.dx"))
         .withColumn("_cy", F.floor(F.col("_tlat") / F.col("_clat")) + F.col("_o.dy"))
         .join(parts, cell).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
         .select(*cell, "_part", F.col("_tlat").alias("_lat"), F.col("_tlon").alias("_lon"), "_counts"))
    names, radii = list(radii_km), list(radii_km.values())

    def around(mine: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = mine[[*by, *keep, "_lat", "_lon"]].copy()
        sums = _sums_around(mine, near, radii) if len(mine) and len(near) else np.zeros((len(names), 0, 1))
        found = found.iloc[:sums.shape[1]]
        for name, values in zip(names, sums.astype(np.int64)):
            found[name] = pd.Series(list(values), found.index, object)
        return found

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.select(*by, *keep).schema)
    found = P.groupBy(*cell, "_part").cogroup(T.groupBy(*cell, "_part")).applyInPandas(
        around, ", ".join([kinds, "_lat double, _lon double", *(f"`{n}` array<long>" for n in names)]))
    return found.withColumnsRenamed({"_lat": point_lat, "_lon": point_lon})


def radius_counts(centres: DataFrame, targets: DataFrame, *, by: list[str], centre_key: str,
                  radii_km: dict[str, float], centre_lat: str = "lat", centre_lon: str = "lon",
                  target_lat: str = "lat", target_lon: str = "lon") -> DataFrame:
    """For every centre, the number of targets of its group within each radius
    (distance <= r, km).  Centres with none get 0.  Every target row counts."""
    hits = sums_within(centres, targets.withColumn("_one", F.array(F.lit(1).cast("long"))), by=by, radii_km=radii_km,
                       counts="_one", keep=(centre_key,), point_lat=centre_lat, point_lon=centre_lon,
                       target_lat=target_lat, target_lon=target_lon)
    # By key, as a centre worked out twice may differ in its last bits.
    hits = hits.groupBy(*by, centre_key).agg(*[F.sum(F.col(n)[0]).alias(n) for n in radii_km])
    return (centres.select(*by, centre_key).join(hits, [*by, centre_key], "left")
            .select(*by, centre_key, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in radii_km]))
