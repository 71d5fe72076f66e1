"""Sensor-fusion and reckoning jobs: fused angle, predicted speed, speed
outliers, dead reckoning, per-axis inertial steps and filling lost fixes.

All of them run as window expressions over the one trip-sorted exchange made
by ``kept_rows``; no Python runs in the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.geo import has_fix
from tripwise.operators.reckon import (GYRO_WEIGHT, first_fix_anchor, last_fix_anchor,
                                       predicted_speed_col, reckon_from_anchor, with_fused_angle,
                                       with_inertial_steps, with_reckon_steps)
from tripwise.operators.trips import ROW_KEY, TRIP_KEY, kept_rows
from tripwise.sources import load


def _fused(spark: SparkSession, base_dir: str, weight: float = GYRO_WEIGHT) -> DataFrame:
    return with_fused_angle(kept_rows(load(spark, base_dir, "telemetry")), weight)


def fused_angle(spark: SparkSession, base_dir: str, weight: float = GYRO_WEIGHT) -> DataFrame:
    """Complementary-filter tilt angle per kept row; stale rows carry the last fresh angle."""
    return _fused(spark, base_dir, weight).select(*ROW_KEY, "dt", "theta", "fresh")


def predicted_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous observed speed + theta * dt, rounded half-even; the first row keeps its speed."""
    return _fused(spark, base_dir).select(*ROW_KEY, "speed", predicted_speed_col().alias("predicted"))


def speed_outliers(spark: SparkSession, base_dir: str, threshold: float = 5.0) -> DataFrame:
    """Per trip: rows with both speeds, and those predicted more than ``threshold`` above."""
    rows = _fused(spark, base_dir).withColumn("predicted", predicted_speed_col())
    both = F.col("predicted").isNotNull() & F.col("speed").isNotNull()
    return rows.groupBy(*TRIP_KEY).agg(
        F.count_if(both).alias("pairs"),
        F.count_if(both & (F.col("predicted") - F.col("speed") > threshold)).alias("outliers"))


def dead_reckon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions reckoned in earth-centred coordinates from the trip's first fix on."""
    rows = with_reckon_steps(_fused(spark, base_dir))
    rows = rows.withColumn("_anchor", first_fix_anchor()).where(F.col("_anchor").isNotNull())
    out = reckon_from_anchor(rows, F.col("_anchor"))
    return out.select(*ROW_KEY, F.col("r_lat").alias("lat"), F.col("r_lon").alias("lon"),
                      F.col("r_alt").alias("alt"))


def gap_fill_reckon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill each run of lost fixes by reckoning from the last good fix before it.

    The anchor of a lost row is the latest fixed row before it in the trip;
    runs at a trip's start have none and give no rows.
    """
    rows = with_reckon_steps(_fused(spark, base_dir))
    rows = rows.withColumn("_anchor", last_fix_anchor())
    lost = rows.where(~has_fix() & F.col("_anchor").isNotNull())
    out = reckon_from_anchor(lost, F.col("_anchor"))
    return out.select(*ROW_KEY, F.col("_anchor.time_stamp").alias("anchor_time"),
                      F.col("r_lat").alias("lat"), F.col("r_lon").alias("lon"))


def inertial_reckon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-axis displacement per step from accelerometer and gyroscope changes, with running sums."""
    rows = with_inertial_steps(kept_rows(load(spark, base_dir, "telemetry")))
    return rows.select(*ROW_KEY, "dx", "dy", "dz", "cx", "cy", "cz")
