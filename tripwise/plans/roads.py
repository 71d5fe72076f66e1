"""Road jobs: snap positions to the nearest road segment, snapping size check,
and ground elevation at each trip's first fix.

Segments are indexed on a grid: each segment is listed under every cell its
bounding box (grown by the snapping radius) touches, packed as one array per
cell, and every point looks up its own cell only.  The per-cell table is
broadcast after a row-count check; above the limit it is a shuffled
equi-join on the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.geo import METRES_PER_DEGREE, has_fix, segment_distance_sql
from tripwise.operators.trips import ROW_KEY, TRIP_KEY, kept_rows
from tripwise.plans.trips import fix_batches
from tripwise.session import checkpoint_dir
from tripwise.sources import load

SNAP_CELL_DEG = 0.005
BROADCAST_CELL_LIMIT = 500_000
DEFAULT_MAX_M = 50.0
# Grid sizes (degrees) tried in turn by the nearest-end-point search; the
# last one covers the whole globe, so every point is resolved.
NEAREST_LEVELS = (0.01, 0.04, 0.16, 0.64, 2.56, 10.24, 180.0)


def _maybe_broadcast(df: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def segment_cells(segments: DataFrame, margin_m: float, cell_deg: float = SNAP_CELL_DEG) -> DataFrame:
    """One row per grid cell with the segments whose grown bounding box touches it."""
    max_abs_lat = F.greatest(F.abs("lat1"), F.abs("lat2"))
    dlat = margin_m / METRES_PER_DEGREE * 1.01 + 1e-9
    dlon = dlat / F.greatest(F.cos(F.radians(max_abs_lat + dlat)), F.lit(1e-6))
    boxed = segments.select(
        "segment_id", "lat1", "lon1", "lat2", "lon2",
        (F.least("lat1", "lat2") - dlat).alias("a"), (F.greatest("lat1", "lat2") + dlat).alias("b"),
        (F.least("lon1", "lon2") - dlon).alias("c"), (F.greatest("lon1", "lon2") + dlon).alias("d"))
    cells = (boxed.withColumn("cx", F.explode(F.sequence(F.floor(F.col("a") / cell_deg), F.floor(F.col("b") / cell_deg))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.col("c") / cell_deg), F.floor(F.col("d") / cell_deg)))))
    return cells.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("segment_id", "lat1", "lon1", "lat2", "lon2")).alias("segs"))


def snap_points(points: DataFrame, segments: DataFrame, max_m: float = DEFAULT_MAX_M) -> DataFrame:
    """Add segment_id, snapped_lat/lon (5 places), snapped, dist_m to points with lat/lon."""
    cells = _maybe_broadcast(segment_cells(segments, max_m), BROADCAST_CELL_LIMIT)
    keyed = (points.withColumn("cx", F.floor(F.col("lat") / SNAP_CELL_DEG))
             .withColumn("cy", F.floor(F.col("lon") / SNAP_CELL_DEG)))
    joined = keyed.join(cells, on=["cx", "cy"], how="left")
    dist = segment_distance_sql("lat", "lon", "s.lat1", "s.lon1", "s.lat2", "s.lon2")
    kx = f"(cos(radians(lat)) * {METRES_PER_DEGREE!r})"
    ky = f"{METRES_PER_DEGREE!r}"
    dx = f"((s.lon2 - s.lon1) * {kx})"
    dy = f"((s.lat2 - s.lat1) * {ky})"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (f"CASE WHEN {len2} = 0 THEN 0D ELSE greatest(0D, least(1D, try_divide("
         f"-(((s.lon1 - lon) * {kx}) * {dx} + ((s.lat1 - lat) * {ky}) * {dy}), {len2}))) END")
    candidates = F.expr(
        f"filter(transform(coalesce(segs, array()), s -> named_struct("
        f"'d', {dist}, 'id', s.segment_id, 'la', s.lat1 + ({t}) * (s.lat2 - s.lat1), "
        f"'lo', s.lon1 + ({t}) * (s.lon2 - s.lon1))), c -> c.d <= {float(max_m)!r})")
    best = F.array_min(candidates)
    out = joined.withColumn("_best", best).drop("cx", "cy", "segs")
    snapped = F.col("_best").isNotNull()
    return (out.withColumn("segment_id", F.col("_best.id"))
            .withColumn("snapped_lat", F.bround(F.when(snapped, F.col("_best.la")).otherwise(F.col("lat")), 5))
            .withColumn("snapped_lon", F.bround(F.when(snapped, F.col("_best.lo")).otherwise(F.col("lon")), 5))
            .withColumn("snapped", snapped)
            .withColumn("dist_m", F.col("_best.d"))
            .drop("_best"))


def _snapped(spark: SparkSession, base_dir: str, max_m: float) -> DataFrame:
    rows = kept_rows(load(spark, base_dir, "telemetry")).withColumn("has_fix", has_fix())
    batched = fix_batches(rows).select(*ROW_KEY, "batch", "lat", "lon")
    return snap_points(batched, load(spark, base_dir, "road_segments"), max_m)


def snap_to_road(spark: SparkSession, base_dir: str, max_m: float = DEFAULT_MAX_M) -> DataFrame:
    """Fixes snapped to the nearest segment within ``max_m`` metres, in batches of ten per trip."""
    return _snapped(spark, base_dir, max_m).select(
        *ROW_KEY, "batch", "segment_id", "snapped_lat", "snapped_lon", "snapped", "dist_m")


def snap_size_check(spark: SparkSession, base_dir: str, max_m: float = DEFAULT_MAX_M) -> DataFrame:
    """Per trip: fixes before snapping, distinct snapped positions after, and rows snapped."""
    snapped = _snapped(spark, base_dir, max_m)
    return snapped.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("before"),
        F.count_distinct("snapped_lat", "snapped_lon").alias("after"),
        F.count_if("snapped").alias("snapped"))


# ------------------------------------------------------------------ elevation

def _end_points(segments: DataFrame) -> DataFrame:
    one = segments.select("segment_id", F.lit(1).alias("end"), F.col("lat1").alias("lat"),
                          F.col("lon1").alias("lon"), F.col("elev1_m").alias("elev"))
    two = segments.select("segment_id", F.lit(2).alias("end"), F.col("lat2").alias("lat"),
                          F.col("lon2").alias("lon"), F.col("elev2_m").alias("elev"))
    return one.unionByName(two).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def nearest_end_point(points: DataFrame, key: list[str], segments: DataFrame) -> DataFrame:
    """Exact nearest segment end point (equirectangular at the point's latitude).

    Grid levels are tried from fine to coarse.  At a level of cell size s the
    3 x 3 cells around a point hold every end point closer than s degrees,
    so a best candidate closer than that (in metres, with the smallest
    cosine in the cells) is the true nearest; points not settled go on to
    the next level.  Ties go to the smaller segment_id, then end 1.  The
    unsettled points are checkpointed between levels, which keeps each
    level's plan shallow; most points settle at the first level.
    """
    ends = _end_points(segments)
    checkpoint_dir(points.sparkSession)
    remaining = points.checkpoint(eager=True)
    settled = []
    for size in NEAREST_LEVELS:
        if remaining.isEmpty():
            break
        cells = (ends.withColumn("cx", F.floor(F.col("lat") / size)).withColumn("cy", F.floor(F.col("lon") / size))
                 .groupBy("cx", "cy").agg(F.collect_list(F.struct("segment_id", "end", "lat", "lon", "elev")).alias("pts")))
        cells = _maybe_broadcast(cells, BROADCAST_CELL_LIMIT)
        offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        probe = (remaining.withColumn("_o", F.explode(offsets))
                 .withColumn("cx", F.floor(F.col("lat") / size) + F.col("_o.i"))
                 .withColumn("cy", F.floor(F.col("lon") / size) + F.col("_o.j")))
        cand = probe.join(cells, on=["cx", "cy"]).select(*key, "lat", "lon", F.explode("pts").alias("e"))
        east = (F.col("e.lon") - F.col("lon")) * F.cos(F.radians("lat")) * METRES_PER_DEGREE
        north = (F.col("e.lat") - F.col("lat")) * METRES_PER_DEGREE
        cand = cand.withColumn("_d", F.sqrt(east * east + north * north))
        best = cand.groupBy(*key, "lat", "lon").agg(
            F.min(F.struct("_d", F.col("e.segment_id").alias("sid"), F.col("e.end").alias("end"),
                           F.col("e.elev").alias("elev"))).alias("b"))
        reach = size * METRES_PER_DEGREE * F.cos(F.radians(F.least(F.abs("lat") + size, F.lit(89.999999))))
        done = best.where((F.col("b._d") <= reach) | F.lit(size >= 180.0)).checkpoint(eager=True)
        settled.append(done)
        remaining = remaining.join(done.select(*key), on=key, how="left_anti").checkpoint(eager=True)
    if not settled:
        return points.select(*key, "lat", "lon", F.lit(None).cast("double").alias("elevation_m"),
                             F.lit(None).cast("double").alias("dist_m")).limit(0)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(*key, "lat", "lon", F.col("b.elev").alias("elevation_m"), F.col("b._d").alias("dist_m"))


def elevation_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ground elevation at each trip's first fix, from the nearest segment end point."""
    rows = kept_rows(load(spark, base_dir, "telemetry")).where(has_fix())
    first = rows.groupBy(*TRIP_KEY).agg(F.min_by(F.struct("lat", "lon"), "time_stamp").alias("p"))
    points = first.select(*TRIP_KEY, F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
    return nearest_end_point(points, TRIP_KEY, load(spark, base_dir, "road_segments"))
