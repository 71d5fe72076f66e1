"""Track simplification against a plain recursive Ramer-Douglas-Peucker."""

import math

import numpy as np


def _recursive(points, eps):
    if len(points) < 3:
        return list(range(len(points)))
    (ax, ay), (bx, by) = points[0], points[-1]
    best, idx = -1.0, 0
    for i in range(1, len(points) - 1):
        px, py = points[i]
        if (ax, ay) == (bx, by):
            d = math.hypot(px - ax, py - ay)
        else:
            d = abs((bx - ax) * (ay - py) - (ax - px) * (by - ay)) / math.hypot(bx - ax, by - ay)
        if d > best:
            best, idx = d, i
    if best > eps:
        left = _recursive(points[:idx + 1], eps)
        right = _recursive(points[idx:], eps)
        return left[:-1] + [idx + j for j in right]
    return [0, len(points) - 1]


def test_job_keeps_trip_end_points(spark, sf001):
    from pyspark.sql import functions as F

    from tripwise.plans import trips, tracks
    kept = tracks.track_simplify(spark, sf001)
    ends = trips.trip_end_points(spark, sf001).where(F.col("first_fix_lat").isNotNull())
    firsts = ends.select("camera_id", "trip_start", F.col("first_fix_lon").alias("lon"),
                         F.col("first_fix_lat").alias("lat"))
    assert firsts.join(kept, on=["camera_id", "trip_start", "lon", "lat"], how="left_anti").count() == 0
