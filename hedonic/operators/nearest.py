"""Exact nearest-amenity search as grid-cell equi-joins.

Comparing every location with every amenity costs ``locations x amenities``
distance evaluations. Here each amenity is assigned to one grid cell, and each
location looks only at the 3 x 3 block of cells around its own. The nearest
candidate found in the block is provably the nearest overall when its distance
is below the block's *guaranteed radius* (the smallest distance from the
location to any point outside the block). Locations that are not resolved move
on to a coarser grid; the last grid has cells so large that the block covers
the whole globe, so every location ends resolved. No step compares all pairs.

Work per location grows with the local amenity density, not with the size of
the amenity table. The amenity side is materialised once per search and
counted: up to ``BROADCAST_MAX_POIS`` rows it is broadcast to every probe
task; a larger side is joined by a shuffle on ``(group, cell)`` instead.
Locations are de-duplicated before the search and joined back afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.geo import EARTH_RADIUS_KM, haversine_km
from hedonic.session import broadcast_if_small, reliable_checkpoint

# Grid levels, given as k where a cell spans 360 / 2**k degrees. Level 15 cells
# are about 1.2 km; each step is 8 times coarser; level 1 (180 degree cells)
# covers the globe with one 3 x 3 block.
DEFAULT_LEVELS = (15, 12, 9, 5, 1)

# Half a unit of the 4th decimal: every point whose distance rounds to d lies
# within d + ROUND_SLACK.
ROUND_SLACK = 0.00005

# Largest amenity side (rows: one per amenity and group) shipped whole to every
# task; about 50 bytes a row, so a few tens of MB at most.
BROADCAST_MAX_POIS = 500_000


def _guaranteed_radius(lat: Column, cell_deg: float) -> Column:
    """Smallest distance (km) from a point in the central cell to any point outside the 3 x 3 block.

    A point outside the block differs by at least one cell in latitude (so it
    is at least R * cell away) or by at least one cell in longitude while its
    latitude lies within two cells of ours; haversine then bounds the distance
    from below by 2R asin(sqrt(cos(lat) cos(|lat| + 2 cell)) sin(cell / 2)).
    """
    c_rad = math.radians(cell_deg)
    by_lat = EARTH_RADIUS_KM * c_rad
    far_lat = F.least(F.abs(lat) + F.lit(2 * cell_deg), F.lit(90.0))
    s = F.sqrt(F.greatest(F.cos(F.radians(lat)) * F.cos(F.radians(far_lat)), F.lit(0.0))) * F.lit(math.sin(c_rad / 2))
    by_lng = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(s, F.lit(1.0)))
    return F.least(F.lit(by_lat), by_lng)


def _cells(lat: Column, lng: Column, cell_deg: float, n_lng: int) -> tuple[Column, Column]:
    ix = F.floor((lat + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    iy = F.pmod(F.floor((lng + F.lit(180.0)) / F.lit(cell_deg)).cast("long"), F.lit(n_lng))
    return ix, iy


def _block(ix: Column, iy: Column, n_lng: int) -> Column:
    """The distinct cells of the 3 x 3 block around (ix, iy), longitude wrapping around."""
    cells = [
        F.struct((ix + F.lit(dx)).alias("cx"), F.pmod(iy + F.lit(dy), F.lit(n_lng)).alias("cy"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    ]
    return F.array_distinct(F.array(*cells))


def nearest_by_group(
    locations: DataFrame,
    pois: DataFrame,
    loc_keys: Sequence[str],
    groups: Sequence[str] | None = None,
    *,
    lat: str = "lat",
    lng: str = "lng",
    eligible: Callable[[DataFrame], Column] | None = None,
    count_within_km: float | None = None,
    levels: Sequence[int] = DEFAULT_LEVELS,
) -> DataFrame:
    """Nearest POI of each group for each location.

    ``locations`` holds ``loc_keys`` (which must include the coordinate columns
    ``lat``/``lng``) and is de-duplicated here. ``pois`` holds ``poi_id, grp,
    p_lat, p_lng`` plus any columns ``eligible`` reads; a POI may appear in
    several groups. ``groups`` are those to search, by default all that POIs have.
    ``eligible(pairs)`` returns a boolean column over a joined
    (location, POI) row: only eligible POIs count.

    Returns one row per (location, group) that has an eligible POI anywhere:
    ``loc_keys..., grp, poi_id, km`` and, with ``count_within_km``, ``n_within``
    (POIs whose rounded distance is at most that radius). Distances are rounded
    to 4 decimals; ties in the rounded distance go to the smallest ``poi_id``.
    Locations lacking a coordinate never appear.
    """
    loc_keys = list(loc_keys)
    # Distinct locations are materialised once: every grid level reads them.
    locs = reliable_checkpoint(
        locations.select(*loc_keys).where(F.col(lat).isNotNull() & F.col(lng).isNotNull()).distinct())
    # The amenity side is read at every level: materialise it once, and ship
    # it whole only when its counted size is bounded.
    pois = reliable_checkpoint(pois.where(F.col("p_lat").isNotNull() & F.col("p_lng").isNotNull()))
    small = pois.count() <= BROADCAST_MAX_POIS
    if groups is None:
        pending = locs.crossJoin(broadcast_if_small(pois.select("grp").distinct()))
    else:
        pending = locs.withColumn("grp", F.explode(F.array(*[F.lit(g) for g in groups])))
    pair_keys = loc_keys + ["grp"]
    # Without any eligible POI a pair would pass through all levels in vain, so such pairs go first.
    kinds = [key for key in pair_keys if key not in (lat, lng)]
    able = pending.select(*kinds).distinct().join(pois, "grp")
    if eligible is not None:
        able = able.where(eligible(able))
    pending = pending.join(able.select(*kinds).distinct(), kinds, "left_semi")
    resolved_parts = []
    for i, k in enumerate(levels):
        n_lng = 2 ** k
        cell_deg = 360.0 / n_lng
        last = i == len(levels) - 1
        pix, piy = _cells(F.col("p_lat"), F.col("p_lng"), cell_deg, n_lng)
        level_pois = pois.withColumns({"cx": pix, "cy": piy})
        if small:
            level_pois = F.broadcast(level_pois)
        lix, liy = _cells(F.col(lat), F.col(lng), cell_deg, n_lng)
        probes = pending.select(*pair_keys, F.explode(_block(lix, liy, n_lng)).alias("cell")).select(
            *pair_keys, F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy"))
        pairs = probes.join(level_pois, ["grp", "cx", "cy"])
        if eligible is not None:
            pairs = pairs.where(eligible(pairs))
        pairs = pairs.withColumn("km", haversine_km(F.col(lat), F.col(lng), F.col("p_lat"), F.col("p_lng")))
        aggs = [F.min(F.struct("km", "poi_id")).alias("best")]
        if count_within_km is not None:
            aggs.append(F.count_if(F.col("km") <= F.lit(count_within_km)).alias("n_within"))
        found = reliable_checkpoint(pairs.groupBy(*pair_keys).agg(*aggs))
        if last:
            ok = F.lit(True)
        else:
            radius = _guaranteed_radius(F.col(lat), cell_deg)
            ok = F.col("best.km") + F.lit(ROUND_SLACK) < radius
            if count_within_km is not None:
                ok = ok & (F.lit(count_within_km + ROUND_SLACK) < radius)
        done = found.where(ok)
        cols = [*pair_keys, F.col("best.poi_id").alias("poi_id"), F.col("best.km").alias("km")]
        if count_within_km is not None:
            cols.append("n_within")
        resolved_parts.append(done.select(*cols))
        if not last:
            pending = reliable_checkpoint(pending.join(done.select(*pair_keys), pair_keys, "left_anti"))
            if pending.isEmpty():
                break
    out = resolved_parts[0]
    for part in resolved_parts[1:]:
        out = out.unionByName(part)
    return out


def pivot_nearest(found: DataFrame, loc_keys: Sequence[str], columns: dict[str, str], value: str = "km") -> DataFrame:
    """One row per location with one column per group: ``{group: column_name}``."""
    return found.groupBy(*loc_keys).agg(
        *[F.max(F.when(F.col("grp") == g, F.col(value))).alias(name) for g, name in columns.items()]
    )
