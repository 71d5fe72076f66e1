"""A live log of trips from the GPS sentences of devices that mark none.

The checkpointed state keeps each sentence's fix with its first arrival, so a
repeated sentence changes nothing and no fix is too late.  Each run writes the
fixes that are new, then the trips that follow from all of them: a late fix may
join two trips, which then stand as one in the log.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.nmea import checked_sentences, rmc_columns
from tripwise.session import scratch_path
from tripwise.streaming.feeds import _run, table_stream

EARTH_RADIUS_KM = 6371.0088
DAY_SECONDS = 86400
FIX = ["lat", "lon", "speed_kmh"]


def run_fixes(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Sentence stream -> valid fixes with the first arrival of their sentence; each batch writes those that changed."""
    checked = checked_sentences(table_stream(spark, base_dir, "nmea_lines")).where(F.col("reason").isNull() & (F.col("type") == "$GPRMC"))
    fixes = checked.select("camera_id", "received_at", F.xxhash64("line").alias("sentence"), *rmc_columns())
    fixes = fixes.where("status = 'A' and lat is not null and lon is not null and fix_time is not null and camera_id is not null")
    state = fixes.groupBy("camera_id", "fix_time", "sentence", *FIX).agg(F.min("received_at").alias("received_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return _run(state.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def last_received(rows: DataFrame) -> DataFrame:
    """One fix per camera and time: of different sentences, the last received counts, at its first arrival."""
    first = rows.groupBy("camera_id", "fix_time", "sentence", *FIX).agg(F.min("received_at").alias("received_at"))
    return first.groupBy("camera_id", "fix_time").agg(F.max_by(F.struct(*FIX), "received_at").alias("fix")).select("camera_id", "fix_time", "fix.*")


def _km(a: Column, b: Column) -> Column:
    """Distance between two near places (lat, lon)."""
    east = F.radians(b["lon"] - a["lon"]) * F.cos(F.radians((a["lat"] + b["lat"]) / 2))
    return EARTH_RADIUS_KM * F.hypot(east, F.radians(b["lat"] - a["lat"]))


def trips_of(fixes: DataFrame, gap: float = 300.0) -> DataFrame:
    """Trips of each camera; a fix more than ``gap`` seconds after the one before begins a new one.

    ``fixes`` are unique by camera and time.  They are put in order within
    each day only; what a day needs to know of earlier ones is a row per day.
    """
    own = F.struct("fix_time", "lat", "lon")
    day = ["camera_id", "_day"]
    in_day, days = Window.partitionBy(*day).orderBy("fix_time"), Window.partitionBy("camera_id").orderBy("_day")
    dated = fixes.withColumn("_day", F.floor(F.unix_seconds("fix_time") / DAY_SECONDS))
    earlier = dated.groupBy(*day).agg(F.max(own).alias("_last")).select(*day, F.lag("_last").over(days).alias("_earlier"))
    steps = dated.join(earlier, day).withColumn("_before", F.coalesce(F.lag(own).over(in_day), "_earlier"))
    begins = F.col("_before").isNull() | (F.unix_micros("fix_time") - F.unix_micros("_before.fix_time") > int(gap * 1_000_000))
    steps = steps.withColumns({"_start": F.when(begins, F.col("fix_time")), "_km": F.when(~begins, _km(F.col("_before"), own))})
    begun = steps.groupBy(*day).agg(F.max("_start").alias("_start"))
    begun = begun.select(*day, F.max("_start").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_begun"))
    start = F.coalesce(F.max("_start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "_begun")
    whole = steps.join(begun, day).withColumn("trip_start", start).groupBy("camera_id", "trip_start").agg(
        F.count("*").alias("fixes"), F.min(own).alias("a"), F.max(own).alias("b"),
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"), F.max("speed_kmh").alias("top_speed_kmh"))
    return whole.select("camera_id", "trip_start", F.col("b.fix_time").alias("trip_end"), "fixes", F.col("a.lat").alias("start_lat"), F.col("a.lon").alias("start_lon"),
                        F.col("b.lat").alias("end_lat"), F.col("b.lon").alias("end_lon"), "distance_km", "top_speed_kmh")


def live_trip_log(spark: SparkSession, base_dir: str, gap: float = 300.0, run_dir: str | None = None) -> DataFrame:
    """Run the sentence stream, write the trips so far, and read them."""
    run_dir = run_dir or scratch_path(spark, "trip-log")
    fixes, log = os.path.join(run_dir, "fixes"), os.path.join(run_dir, "trips")
    run_fixes(spark, base_dir, fixes, os.path.join(run_dir, "checkpoint"))
    trips = trips_of(last_received(spark.read.parquet(fixes)), gap)
    trips.write.mode("overwrite").parquet(log)
    return spark.read.schema(trips.schema).parquet(log)
