"""Geofence operators: which zone a position lies in, or is near.

Zones are polygons of (lat, lon) vertices with a priority and an alert
radius.  Matching a point to zones is a theta join; it is made an equi-join
on a coarse grid: each zone is listed under every grid cell its bounding box
(grown by the alert radius when testing nearness) touches, and each point
looks up its single cell.  The exact polygon test then runs as a
higher-order function over the few zones of that cell.

The cell table is broadcast only after its row count is checked against
``BROADCAST_CELL_LIMIT``; beyond that the join is a shuffled equi-join on
the cell (adaptive execution splits a hot cell).  Either way no point is
ever paired with every zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.geo import (METRES_PER_DEGREE, open_ring, ring_contains_sql,
                                    ring_distance_sql)

CELL_DEG = 0.01
BROADCAST_CELL_LIMIT = 200_000
DEFAULT_RADIUS_M = 100


def valid_zones(zones: DataFrame) -> DataFrame:
    """Zones whose ring (closing repeat dropped) has at least 3 distinct points."""
    return (zones.select("zone", "priority", "radius_m", open_ring("ring").alias("ring"))
            .where(F.col("ring").isNotNull() & (F.size(F.array_distinct("ring")) >= 3)))


def _zone_cells(zones: DataFrame, margin_m: Column | None) -> DataFrame:
    """One row per grid cell: the zones whose (grown) bounding box touches it."""
    lats = F.transform("ring", lambda p: p["lat"])
    lons = F.transform("ring", lambda p: p["lon"])
    boxed = zones.select(
        "zone", "priority", "radius_m", "ring",
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"),
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"))
    if margin_m is not None:
        dlat = margin_m / METRES_PER_DEGREE
        worst_cos = F.cos(F.radians(F.greatest(F.abs("min_lat"), F.abs("max_lat")) + dlat))
        dlon = dlat / F.greatest(worst_cos, F.lit(1e-6))
        # a small extra margin keeps rounding at the box edge harmless
        dlat, dlon = dlat * 1.01 + 1e-9, dlon * 1.01 + 1e-9
        boxed = (boxed.withColumn("min_lat", F.col("min_lat") - dlat)
                 .withColumn("max_lat", F.col("max_lat") + dlat)
                 .withColumn("min_lon", F.col("min_lon") - dlon)
                 .withColumn("max_lon", F.col("max_lon") + dlon))
    cell = F.lit(CELL_DEG)
    cells = (boxed
             .withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_lat") / cell),
                                                    F.floor(F.col("max_lat") / cell))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_lon") / cell),
                                                    F.floor(F.col("max_lon") / cell)))))
    return (cells.groupBy("cx", "cy")
            .agg(F.collect_list(F.struct("priority", "zone", "ring", "radius_m")).alias("cell_zones")))


def _attach_cell_zones(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Left-join each point to the zones listed under its grid cell."""
    n_cells = cells.count()
    side = F.broadcast(cells) if n_cells <= BROADCAST_CELL_LIMIT else cells
    cell = F.lit(CELL_DEG)
    keyed = (points.withColumn("cx", F.floor(F.col("lat") / cell))
             .withColumn("cy", F.floor(F.col("lon") / cell)))
    return keyed.join(side, on=["cx", "cy"], how="left").drop("cx", "cy")


def with_containing_zone(points: DataFrame, zones: DataFrame, zone_col: str = "zone",
                         priority_col: str | None = None) -> DataFrame:
    """Add the containing valid zone of smallest priority (null when none).

    ``points`` need ``lat`` and ``lon`` columns with a fix.
    """
    cells = _zone_cells(valid_zones(zones), None)
    joined = _attach_cell_zones(points, cells)
    inside = F.expr(
        "filter(coalesce(cell_zones, array()), z -> "
        + ring_contains_sql("z.ring", "lat", "lon") + ")")
    best = F.array_min(F.transform(inside, lambda z: F.struct(z["priority"].alias("p"),
                                                              z["zone"].alias("z"))))
    out = joined.withColumn("_best", best).withColumn(zone_col, F.col("_best.z"))
    if priority_col:
        out = out.withColumn(priority_col, F.col("_best.p"))
    return out.drop("_best", "cell_zones")


def with_inside_zone_flag(points: DataFrame, zones: DataFrame, zone_name: str,
                          flag_col: str = "inside") -> DataFrame:
    """Flag points strictly inside the single named valid zone (priority ignored)."""
    one = valid_zones(zones).where(F.col("zone") == F.lit(zone_name))
    cells = _zone_cells(one, None)
    joined = _attach_cell_zones(points, cells)
    inside = F.expr(
        "exists(coalesce(cell_zones, array()), z -> "
        + ring_contains_sql("z.ring", "lat", "lon") + ")")
    return joined.withColumn(flag_col, inside).drop("cell_zones")


def with_near_zones(points: DataFrame, zones: DataFrame, default_radius_m: int = DEFAULT_RADIUS_M,
                    col: str = "near_zones") -> DataFrame:
    """Add the sorted names of valid zones the point is inside or within radius of."""
    vz = valid_zones(zones).withColumn(
        "radius_m", F.coalesce(F.col("radius_m"), F.lit(default_radius_m)))
    cells = _zone_cells(vz, F.col("radius_m").cast("double"))
    joined = _attach_cell_zones(points, cells)
    near = F.expr(
        "filter(coalesce(cell_zones, array()), z -> "
        + ring_contains_sql("z.ring", "lat", "lon") + " OR "
        + ring_distance_sql("z.ring", "lat", "lon") + " <= z.radius_m)")
    return (joined.withColumn(col, F.array_sort(F.transform(near, lambda z: z["zone"])))
            .drop("cell_zones"))


def middle_vertex(zones: DataFrame) -> DataFrame:
    """Middle vertex of each ring as stored: index round-half-even(n / 2), 0-based."""
    n = F.size("ring")
    idx = F.bround(n / 2.0, 0).cast("int")
    point = F.when(n > 0, F.element_at("ring", F.least(idx, n - 1) + 1))
    return zones.select("zone", F.when(n > 0, idx).alias("idx"),
                        point["lat"].alias("lat"), point["lon"].alias("lon"))
