"""Geofence jobs: dwell per zone, positions per zone, inside share, near alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.geo import has_fix
from tripwise.operators.geofence import (DEFAULT_RADIUS_M, middle_vertex, with_containing_zone,
                                         with_inside_zone_flag, with_near_zones)
from tripwise.operators.trips import ROW_KEY, TRIP_KEY, kept_rows, next_step_seconds, trip_window
from tripwise.sources import load


def _fixed_rows(spark: SparkSession, base_dir: str, with_next_dt: bool = False) -> DataFrame:
    rows = kept_rows(load(spark, base_dir, "telemetry"))
    if with_next_dt:
        rows = rows.withColumn("dt_next", next_step_seconds())
    return rows.where(has_fix())


def zone_dwell(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows and seconds per trip and zone from points carrying ``dt_next``."""
    zoned = with_containing_zone(points, zones).where(F.col("zone").isNotNull())
    return zoned.groupBy(*TRIP_KEY, "zone").agg(
        F.count(F.lit(1)).alias("seconds"), F.sum("dt_next").alias("dt_seconds"))


def geofence_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each trip spends in each zone (first matching zone by priority)."""
    points = _fixed_rows(spark, base_dir, with_next_dt=True).select(*ROW_KEY, "lat", "lon", "dt_next")
    return zone_dwell(points, load(spark, base_dir, "zones"))


def geofence_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions inside a zone, with that zone, per trip."""
    points = _fixed_rows(spark, base_dir).select(*ROW_KEY, "lat", "lon")
    zoned = with_containing_zone(points, load(spark, base_dir, "zones"))
    return zoned.where(F.col("zone").isNotNull()).select(*ROW_KEY, "zone", "lat", "lon")


def zone_inside_share(spark: SparkSession, base_dir: str, zone: str = "centre") -> DataFrame:
    """Per trip: fixes, fixes inside the named zone, and their share (null for a trip without fixes)."""
    rows = kept_rows(load(spark, base_dir, "telemetry")).select(*ROW_KEY, "lat", "lon", has_fix().alias("fix"))
    flagged = with_inside_zone_flag(rows, load(spark, base_dir, "zones"), zone)
    return (flagged.groupBy(*TRIP_KEY)
            .agg(F.count_if("fix").alias("total"), F.count_if(F.col("fix") & F.col("inside")).alias("inside"))
            .withColumn("share", F.try_divide(F.col("inside"), F.col("total"))))


def near_transitions(points: DataFrame) -> DataFrame:
    """Enter/leave rows from per-point ``near_zones`` arrays, per trip in time order.

    A zone is entered at a fix that is near it when the previous fix of the
    trip was not (or there is none), and left at the first fix after that
    which is not near it.
    """
    prev = F.lag("near_zones").over(trip_window())
    prev = F.coalesce(prev, F.array().cast("array<string>"))
    events = (points.withColumn("_prev", prev)
              .withColumn("_ev", F.concat(
                  F.transform(F.array_except("near_zones", "_prev"),
                              lambda z: F.struct(z.alias("zone"), F.lit("enter").alias("kind"))),
                  F.transform(F.array_except("_prev", "near_zones"),
                              lambda z: F.struct(z.alias("zone"), F.lit("leave").alias("kind"))))))
    return (events.where(F.size("_ev") > 0)
            .select(*TRIP_KEY, F.explode("_ev").alias("_e"), "time_stamp")
            .select(*TRIP_KEY, F.col("_e.zone").alias("zone"), "time_stamp", F.col("_e.kind").alias("kind")))


def zone_near_alert(spark: SparkSession, base_dir: str,
                    default_radius_m: int = DEFAULT_RADIUS_M) -> DataFrame:
    """Enter and leave alerts when a vehicle comes within a zone's alert radius."""
    points = _fixed_rows(spark, base_dir).select(*ROW_KEY, "lat", "lon")
    near = with_near_zones(points, load(spark, base_dir, "zones"), default_radius_m)
    return near_transitions(near)


def zone_centre_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Middle vertex of every zone ring."""
    return middle_vertex(load(spark, base_dir, "zones"))
