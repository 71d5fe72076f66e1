"""Trip tables: ingest, trip list and summary, end points, lost fixes, light tracks.

Every job reads ``telemetry`` below a table folder, keeps one row per
(camera_id, trip_start, time_stamp) and works per trip.  All of them share a
single exchange on the trip key; per-trip aggregates after the window reuse
its partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.codes import first_sample, firmware_of, seconds_between, utc_date
from tripwise.functions.geo import has_fix, parse_location
from tripwise.operators.trips import (ROW_KEY, TRIP_KEY, kept_rows, lost_fix_runs,
                                      quarantined_rows, row_number_in_trip, trip_running,
                                      trip_window)
from tripwise.session import scratch_path
from tripwise.sources import load


def _telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "telemetry")


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_rows(_telemetry(spark, base_dir)).withColumn("has_fix", has_fix())


def _utc_midnight(day: str | _dt.date) -> F.Column:
    """Instant of 00:00 UTC on ``day`` as a foldable literal (pushed to the scan)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    epoch = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp()
    return F.timestamp_micros(F.lit(int(epoch) * 1_000_000))


# ------------------------------------------------------------------ ingest

def clean_trip_rows(telemetry: DataFrame) -> DataFrame:
    """Clean, de-duplicated trip rows with parsed position and IMU readings."""
    fix_lat, fix_lon = parse_location("location")
    return kept_rows(telemetry).select(
        *ROW_KEY, "received_at",
        fix_lat.alias("fix_lat"), fix_lon.alias("fix_lon"), has_fix().alias("has_fix"),
        "speed", "heading", "distance", firmware_of("version").alias("firmware"),
        *[first_sample(c).alias(c) for c in ("ax", "ay", "az", "gx", "gy", "gz")])


def telemetry_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean trip table by trip date, and rows without a key beside it, and read the table.

    Below ``out_dir``, ``trips`` holds the table and ``quarantine`` the other rows.
    """
    out_dir = out_dir or scratch_path(spark, "telemetry")
    ingest_telemetry(spark, base_dir, f"{out_dir}/trips", f"{out_dir}/quarantine")
    clean = clean_trip_rows(_telemetry(spark, base_dir))
    return spark.read.schema(f"{clean.schema.toDDL()}, trip_date date").parquet(f"{out_dir}/trips").drop("trip_date")


def write_trip_table(clean: DataFrame, out_dir: str, quarantine: DataFrame | None = None,
                     quarantine_dir: str | None = None) -> None:
    """Write the clean table partitioned by trip date (UTC).

    Dynamic partition overwrite replaces only the dates present in this run,
    so re-running a day gives the same table and leaves other days alone.
    """
    (clean.withColumn("trip_date", utc_date("trip_start"))
     .repartition("trip_date", "camera_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(out_dir))
    if quarantine is not None and quarantine_dir:
        quarantine.write.mode("overwrite").parquet(quarantine_dir)


def ingest_telemetry(spark: SparkSession, base_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """Job: raw telemetry -> partitioned clean table + quarantine of keyless rows."""
    raw = _telemetry(spark, base_dir)
    write_trip_table(clean_trip_rows(raw), out_dir, quarantined_rows(raw), quarantine_dir)


# ------------------------------------------------------------------ trip tables

def trip_list(spark: SparkSession, base_dir: str, since: str = "2019-01-01") -> DataFrame:
    """Trips starting on or after ``since`` (UTC date) with distance and first fix."""
    raw = _telemetry(spark, base_dir).where(F.col("trip_start") >= _utc_midnight(since))
    rows = kept_rows(raw).withColumn("has_fix", has_fix())
    return rows.groupBy(*TRIP_KEY).agg(
        (F.max("distance") - F.min("distance")).alias("total_distance"),
        F.min_by("location", F.when(F.col("has_fix"), F.col("time_stamp"))).alias("location"),
        F.count(F.lit(1)).alias("rows"))


def trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trip: firmware, UTC and local start/end, duration, distance, fixes."""
    rows = _kept(spark, base_dir)
    per_trip = rows.groupBy(*TRIP_KEY).agg(
        firmware_of(F.min_by("version", "time_stamp")).alias("firmware"),
        F.min("time_stamp").alias("start_utc"),
        F.max("time_stamp").alias("end_utc"),
        (F.max("distance") - F.min("distance")).alias("total_distance"),
        F.count_if(F.col("has_fix")).alias("fixes"),
        F.count_if(~F.col("has_fix")).alias("lost_fixes"),
        F.coalesce(F.bool_or(F.col("event") == "end"), F.lit(False)).alias("has_end"))
    devices = load(spark, base_dir, "devices").select("camera_id", "time_zone")
    tz = F.coalesce(F.col("time_zone"), F.lit("UTC"))
    return (per_trip.join(devices, on="camera_id", how="left")
            .select(*TRIP_KEY, "firmware", tz.alias("time_zone"), "start_utc", "end_utc",
                    F.from_utc_timestamp("start_utc", tz).alias("start_local"),
                    F.from_utc_timestamp("end_utc", tz).alias("end_local"),
                    seconds_between("end_utc", "start_utc").alias("duration_s"),
                    "total_distance", "fixes", "lost_fixes", "has_end"))


def trip_end_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """First/last row time and first/last valid fix of every trip."""
    rows = _kept(spark, base_dir)
    fix_ts = F.when(F.col("has_fix"), F.col("time_stamp"))
    pos = F.struct("lat", "lon")
    return (rows.groupBy(*TRIP_KEY).agg(
        F.min("time_stamp").alias("first_time"), F.max("time_stamp").alias("last_time"),
        F.min_by(pos, fix_ts).alias("_first"), F.max_by(pos, fix_ts).alias("_last"))
        .select(*TRIP_KEY, "first_time", "last_time",
                F.col("_first.lat").alias("first_fix_lat"), F.col("_first.lon").alias("first_fix_lon"),
                F.col("_last.lat").alias("last_fix_lat"), F.col("_last.lon").alias("last_fix_lon")))


def firmware_by_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firmware on each trip's earliest row; trips and cameras per firmware."""
    rows = kept_rows(_telemetry(spark, base_dir))
    per_trip = rows.groupBy(*TRIP_KEY).agg(
        firmware_of(F.min_by("version", "time_stamp")).alias("firmware"))
    return per_trip.groupBy("firmware").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("camera_id").alias("cameras"))


# ------------------------------------------------------------------ lost fixes

def lost_fix_runs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive rows without a fix, one row per run."""
    return lost_fix_runs(_kept(spark, base_dir)).select(
        *TRIP_KEY, "first_row", "last_row", "first_time", "last_time", "n_rows")


def lost_fix_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a fix per trip; ``full_gps`` when there are none."""
    rows = _kept(spark, base_dir)
    return (rows.groupBy(*TRIP_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("has_fix")).alias("lost"))
            .withColumn("full_gps", F.col("lost") == 0))


def forward_fill_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carry the last earlier fix of the trip into rows without a fix."""
    rows = _kept(spark, base_dir)
    last_fix = F.last(F.when(F.col("has_fix"), F.struct("lat", "lon")), ignorenulls=True).over(trip_running())
    return (rows.withColumn("_pos", last_fix)
            .select(*ROW_KEY, F.col("_pos.lat").alias("lat_filled"), F.col("_pos.lon").alias("lon_filled"),
                    (~F.col("has_fix") & F.col("_pos").isNotNull()).alias("filled")))


def every_nth_point(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """Every n-th kept row of each trip (numbering from 0, so the first row always)."""
    rows = kept_rows(_telemetry(spark, base_dir))
    numbered = rows.withColumn("row_no", (row_number_in_trip() - 1).cast("int"))
    return numbered.where(F.col("row_no") % n == 0).select(
        *TRIP_KEY, "row_no", "time_stamp", "lat", "lon")


def fix_batches(rows: DataFrame, size: int = 10) -> DataFrame:
    """Number fixes 0.. per trip and give each its batch of ``size`` points."""
    fixes = rows.where(F.col("has_fix"))
    return (fixes.withColumn("point_no", (F.row_number().over(trip_window()) - 1).cast("int"))
            .withColumn("batch", F.floor(F.col("point_no") / size).cast("int")))


def batches_of_ten(spark: SparkSession, base_dir: str, size: int = 10) -> DataFrame:
    """Consecutive batches of ``size`` fixes per trip; the short last batch is kept."""
    batched = fix_batches(_kept(spark, base_dir), size)
    agg = batched.groupBy(*TRIP_KEY, "batch").agg(
        F.min("point_no").alias("first_no"), F.max("point_no").alias("last_no"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.array_sort(F.collect_list(F.struct("point_no", "lat", "lon"))).alias("_pts"))
    return agg.select(*TRIP_KEY, "batch", "first_no", "last_no", "n_points",
                      F.transform("_pts", lambda p: F.struct(p["lat"].alias("lat"),
                                                             p["lon"].alias("lon"))).alias("points"))


def heat_cells(spark: SparkSession, base_dir: str, places: int = 3) -> DataFrame:
    """Heat-map weights: fixes per position cell rounded half-even to ``places``."""
    rows = _kept(spark, base_dir).where(F.col("has_fix"))
    return (rows.select(F.bround("lat", places).alias("cell_lat"), F.bround("lon", places).alias("cell_lon"))
            .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("weight")))


# ------------------------------------------------------------------ one trip

IMU_COLUMNS = ["ax", "ay", "az", "gx", "gy", "gz"]


def sensor_readings(telemetry: DataFrame, from_row: int = 0, to_row: int | None = None) -> DataFrame:
    """Complete readings of every trip, without its first and last row.

    Rows that lack a value are left out, rows without a fix stay.  ``from_row``
    (included) and ``to_row`` (not included) keep a slice of what remains of
    each trip, counted from 0.
    """
    order = trip_window()
    inner = (kept_rows(telemetry)
             .withColumn("_inner", F.lag("time_stamp").over(order).isNotNull() & F.lead("time_stamp").over(order).isNotNull())
             .where("_inner"))
    readings = inner.select(*ROW_KEY, "speed", "heading", "lat", "lon", *[first_sample(c).alias(c) for c in IMU_COLUMNS]).dropna()
    if from_row or to_row is not None:
        place = F.row_number().over(order) - 1
        inside = F.col("_place") >= from_row
        inside = inside if to_row is None else inside & (F.col("_place") < to_row)
        readings = readings.withColumn("_place", place).where(inside).drop("_place")
    return readings


def one_trip_readings(spark: SparkSession, base_dir: str, camera_id: str | None = None,
                      trip_start: _dt.datetime | None = None, from_row: int = 0, to_row: int | None = None) -> DataFrame:
    """One trip's readings in time order, ready for reckoning or filtering.

    Camera and start reach the scan as filters.  Without them the trip that
    starts last is taken, within what the given one allows; a start without a
    time zone is UTC.  An unknown trip gives no rows.
    """
    rows = _telemetry(spark, base_dir).where("time_stamp is not null")
    if camera_id is not None:
        rows = rows.where(F.col("camera_id") == camera_id)
    if trip_start is not None:
        aware = trip_start if trip_start.tzinfo else trip_start.replace(tzinfo=_dt.timezone.utc)
        micros = (aware - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
        rows = rows.where(F.col("trip_start") == F.timestamp_micros(F.lit(micros)))
    if camera_id is None or trip_start is None:
        last = (rows.where("camera_id is not null and trip_start is not null")
                .orderBy(F.desc("trip_start"), "camera_id").select("camera_id", F.unix_micros("trip_start")).first())
        if last is None:
            rows = rows.limit(0)
        else:
            rows = rows.where((F.col("camera_id") == last[0]) & (F.col("trip_start") == F.timestamp_micros(F.lit(last[1]))))
    return sensor_readings(rows, from_row, to_row).orderBy("time_stamp").drop(*TRIP_KEY)
