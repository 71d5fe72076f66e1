"""Sensor fusion and reckoning per trip, as window expressions.

The complementary filter blends the accelerometer tilt with the gyroscope
angle.  Reckoning adds a per-step displacement that does not depend on the
position itself, so the position after n steps is the start position plus a
prefix sum of the steps: a running ``sum`` over the trip window instead of a
loop, which Spark evaluates in one pass over the sorted trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.codes import first_sample
from tripwise.functions.geo import ecef_to_geodetic, geodetic_to_ecef, has_fix
from tripwise.operators.trips import step_seconds, trip_running, trip_window

IMU_COLUMNS = ("ax", "ay", "az", "gx", "gy", "gz")
GYRO_WEIGHT = 0.95
KMH_TO_MS = 1.0 / 3.6


def with_imu_readings(rows: DataFrame) -> DataFrame:
    """Replace the IMU text lists by their first sample (double, null if none)."""
    for name in IMU_COLUMNS:
        rows = rows.withColumn(name, first_sample(name))
    return rows


def with_fused_angle(rows: DataFrame, weight: float = GYRO_WEIGHT) -> DataFrame:
    """Add ``dt``, ``theta`` and ``fresh`` (complementary filter) to kept trip rows.

    theta_a = atan(ay/az); theta_g = atan(gy/gz) + (gx - previous gx) * dt
    (no gyro-change term on a trip's first row); theta = w*theta_g +
    (1-w)*theta_a.  A zero divisor or a missing reading leaves the row stale:
    it carries the nearest earlier fresh theta of the trip (null if none).
    """
    w = trip_window()
    rows = with_imu_readings(rows)
    first_row = F.lag("time_stamp").over(w).isNull()
    prev_gx = F.lag("gx").over(w)
    rows = (rows.withColumn("dt", step_seconds())
            .withColumn("_first", first_row)
            .withColumn("_prev_gx", prev_gx))
    ay, az, gx, gy, gz = (F.col(c) for c in ("ay", "az", "gx", "gy", "gz"))
    usable = (ay.isNotNull() & az.isNotNull() & gy.isNotNull() & gz.isNotNull()
              & (az != 0) & (gz != 0)
              & (F.col("_first") | (gx.isNotNull() & F.col("_prev_gx").isNotNull())))
    theta_a = F.atan(F.try_divide(ay, az))
    gyro_change = F.when(F.col("_first"), F.lit(0.0)).otherwise((gx - F.col("_prev_gx")) * F.col("dt"))
    theta_g = F.atan(F.try_divide(gy, gz)) + gyro_change
    fresh_theta = F.when(usable, weight * theta_g + (1.0 - weight) * theta_a)
    rows = rows.withColumn("_fresh_theta", fresh_theta)
    return (rows.withColumn("theta", F.last("_fresh_theta", ignorenulls=True).over(trip_running()))
            .withColumn("fresh", F.col("_fresh_theta").isNotNull())
            .drop("_first", "_prev_gx", "_fresh_theta"))


def predicted_speed_col() -> Column:
    """Previous observed speed plus theta * dt, rounded half-even (first row: own speed)."""
    prev_speed = F.lag("speed").over(trip_window())
    return (F.when(F.lag("time_stamp").over(trip_window()).isNull(), F.col("speed"))
            .otherwise(F.bround(prev_speed + F.col("theta") * F.col("dt"), 0)))


def with_reckon_steps(rows: DataFrame) -> DataFrame:
    """Add the step ``d`` = 0.5*theta*dt^2 + (v - previous v)*dt (null terms 0)
    and its running sum ``d_sum`` over the trip.  Needs ``theta`` and ``dt``."""
    prev_v = F.lag("speed").over(trip_window())
    d = (F.coalesce(0.5 * F.col("theta") * F.col("dt") * F.col("dt"), F.lit(0.0))
         + F.coalesce((F.col("speed") - prev_v) * F.col("dt"), F.lit(0.0)))
    return (rows.withColumn("_d", d)
            .withColumn("d_sum", F.sum("_d").over(trip_running()))
            .drop("_d"))


def reckon_from_anchor(rows: DataFrame, anchor: Column) -> DataFrame:
    """Positions reckoned from ``anchor`` (struct of lat, lon, d_sum at the anchor row).

    ECEF of the anchor (height 0) plus the steps summed since the anchor
    row on each axis, converted back to WGS-84 ``lat``, ``lon``, ``alt``.
    """
    x0, y0, z0 = geodetic_to_ecef(anchor["lat"], anchor["lon"], F.lit(0.0))
    shift = F.col("d_sum") - anchor["d_sum"]
    rows = (rows.withColumn("_x", x0 + shift).withColumn("_y", y0 + shift)
            .withColumn("_z", z0 + shift))
    rows = ecef_to_geodetic(rows, "_x", "_y", "_z", "r_lat", "r_lon", "r_alt")
    return rows.drop("_x", "_y", "_z")


def first_fix_anchor() -> Column:
    """The trip's first fixed row so far (running): struct(time_stamp, lat, lon, d_sum)."""
    return F.first(F.when(has_fix(), F.struct("time_stamp", "lat", "lon", "d_sum")),
                   ignorenulls=True).over(trip_running())


def last_fix_anchor() -> Column:
    """The latest fixed row at or before each row: struct(time_stamp, lat, lon, d_sum)."""
    return F.last(F.when(has_fix(), F.struct("time_stamp", "lat", "lon", "d_sum")),
                  ignorenulls=True).over(trip_running())


def with_inertial_steps(rows: DataFrame) -> DataFrame:
    """Per-axis displacement per step and their running sums.

    d_k = 0.5*(a_k - prev a_k)*dt^2 + v0*dt + ((g_k - prev g_k)*a_k - prev a_k)
    with v0 the previous row's speed in m/s; null on a trip's first row.
    """
    w = trip_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = with_imu_readings(rows).withColumn("_dt", step_seconds())
    v0 = F.lag("speed").over(w) * KMH_TO_MS
    dt = F.col("_dt")
    for axis, a, g in (("x", "ax", "gx"), ("y", "ay", "gy"), ("z", "az", "gz")):
        pa, pg = F.lag(a).over(w), F.lag(g).over(w)
        d = 0.5 * (F.col(a) - pa) * dt * dt + v0 * dt + ((F.col(g) - pg) * F.col(a) - pa)
        rows = rows.withColumn(f"d{axis}", d)
    for axis in ("x", "y", "z"):
        rows = rows.withColumn(f"c{axis}", F.sum(f"d{axis}").over(running))
    return rows.drop("_dt")
