"""Track jobs: Ramer-Douglas-Peucker simplification and trips as sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.geo import has_fix
from tripwise.operators.simplify import simplify_trip
from tripwise.operators.trips import ROW_KEY, TRIP_KEY, kept_rows, spread_by_trip
from tripwise.sources import load

DAY_SECONDS = 86400


def track_simplify(spark: SparkSession, base_dir: str, epsilon: float = 1e-4) -> DataFrame:
    """Fixes of each trip kept by Ramer-Douglas-Peucker on (lon, lat) with ``epsilon`` degrees."""
    fixes = kept_rows(spread_by_trip(load(spark, base_dir, "telemetry"))).where(has_fix()).select(*ROW_KEY, "lon", "lat")
    return fixes.groupBy(*TRIP_KEY).applyInPandas(
        simplify_trip(epsilon),
        "camera_id string, trip_start timestamp, time_stamp timestamp, lon double, lat double")


def sessions(rows: DataFrame, gap_s: float, key: str = "camera_id", ts: str = "time_stamp") -> DataFrame:
    """Split each key's rows into sessions ending where the next row is more than ``gap_s`` later.

    Sessions are first found inside each (key, UTC day), so a key with a
    large share of all rows is spread over its days.  Only the first and
    last session of each day can continue across midnight; those few rows
    per key and day are linked by a second, small window, and the pieces of
    a session are then summed.
    """
    gap_us = int(gap_s * 1_000_000)
    t = F.unix_micros(F.col(ts))
    day = F.floor(F.unix_seconds(F.col(ts)) / DAY_SECONDS)
    per_day = Window.partitionBy(key, "_day").orderBy(ts)
    local = (rows.select(key, ts).withColumn("_day", day)
             .withColumn("_new", F.coalesce(t - F.unix_micros(F.lag(ts).over(per_day)) > gap_us, F.lit(True)))
             .withColumn("_sid", F.sum(F.col("_new").cast("int")).over(
                 per_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    pieces = local.groupBy(key, "_day", "_sid").agg(
        F.min(ts).alias("start"), F.max(ts).alias("end"), F.count(F.lit(1)).alias("rows"))
    last_sid = F.max("_sid").over(Window.partitionBy(key, "_day"))
    pieces = pieces.withColumn("_edge", (F.col("_sid") == 1) | (F.col("_sid") == last_sid))
    edges = pieces.where("_edge")
    by_start = Window.partitionBy(key).orderBy("start")
    prev_end = F.lag("end").over(by_start)
    prev_day = F.lag("_day").over(by_start)
    joins = (prev_end.isNotNull() & (prev_day != F.col("_day"))
             & (F.unix_micros("start") - F.unix_micros(prev_end) <= gap_us))
    linked = (edges.withColumn("_grp", F.sum(F.when(joins, 0).otherwise(1)).over(
        by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select(key, "_day", "_sid", "_grp"))
    tagged = pieces.join(linked, on=[key, "_day", "_sid"], how="left")
    group = F.when(F.col("_grp").isNotNull(), F.concat(F.lit("e"), F.col("_grp").cast("string"))).otherwise(
        F.concat(F.lit("d"), F.col("_day").cast("string"), F.lit(":"), F.col("_sid").cast("string")))
    return (tagged.withColumn("_g", group).groupBy(key, "_g")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("rows").alias("rows"))
            .drop("_g"))


def trip_sessions(spark: SparkSession, base_dir: str, gap: float = 300.0) -> DataFrame:
    """Sessions of each camera's rows (exact repeats once), split by gaps over ``gap`` seconds."""
    rows = load(spark, base_dir, "telemetry").dropDuplicates().where(F.col("camera_id").isNotNull()
                                                                     & F.col("time_stamp").isNotNull())
    return sessions(rows, gap).select("camera_id", "session_start", "session_end", "rows")
