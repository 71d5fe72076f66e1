"""Trips completed by rows that devices send late.

Telemetry and late rows are both read as streams and appended to logs of
deliveries, each file once, also after a restart.  The trip table holds one
row per camera, trip and time stamp, the last received, partitioned by trip
date.  Late rows replace only the dates they belong to, so running again
changes nothing, and no row is dropped for being late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.codes import utc_date
from tripwise.functions.geo import has_fix
from tripwise.operators.trips import ROW_KEY, TRIP_KEY
from tripwise.session import scratch_path
from tripwise.sources.schemas import TABLE_SCHEMAS
from tripwise.streaming.feeds import _run, table_stream

VALUES = [c for c in TABLE_SCHEMAS["telemetry"].names if c not in ROW_KEY]


def run_deliveries(spark: SparkSession, base_dir: str, name: str, log_dir: str, checkpoint: str,
                   available_now: bool = True):
    """Append the rows of table ``name``, telemetry or late_telemetry, to its log of deliveries."""
    rows = table_stream(spark, base_dir, name).dropna(subset=ROW_KEY)
    dated = rows.withColumn("trip_date", utc_date("trip_start"))
    return _run(dated.writeStream.format("parquet").partitionBy("trip_date").option("path", os.path.join(log_dir, name))
                .option("checkpointLocation", os.path.join(checkpoint, name)), available_now)


def merged_rows(deliveries: DataFrame) -> DataFrame:
    """One row per key, the last received, preferably with a fix.

    ``late`` tells whether a late row came for the key, ``on_time`` whether
    another did, and ``fix_on_time`` whether the last of those had a fix.
    """
    order = F.struct("received_at", has_fix())
    kept = deliveries.groupBy("trip_date", *ROW_KEY).agg(
        F.max_by(F.struct(*VALUES), order).alias("r"), F.bool_or("late").alias("late"),
        F.bool_or(~F.col("late")).alias("on_time"),
        F.coalesce(F.max_by(has_fix(), F.when(~F.col("late"), order)), F.lit(False)).alias("fix_on_time"))
    return kept.select(*ROW_KEY, "r.*", "late", "on_time", "fix_on_time", "trip_date")


def _write_trips(rows: DataFrame, table_dir: str) -> None:
    (rows.repartition("trip_date", "camera_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(table_dir))


def trip_backfill(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Build the trip table, merge the late rows into it, and report each trip they reached.

    Rows and fixes are counted without and with the late rows.
    """
    run_dir = run_dir or scratch_path(spark, "trip-backfill")
    log, table, checkpoint = (os.path.join(run_dir, d) for d in ("deliveries", "trips", "checkpoint"))

    def delivered(name: str) -> DataFrame:
        rows = spark.read.schema(f"{TABLE_SCHEMAS[name].toDDL()}, trip_date date").parquet(os.path.join(log, name))
        return rows.withColumn("late", F.lit(name == "late_telemetry"))

    run_deliveries(spark, base_dir, "telemetry", log, checkpoint)
    _write_trips(merged_rows(delivered("telemetry")), table)
    run_deliveries(spark, base_dir, "late_telemetry", log, checkpoint)
    late = delivered("late_telemetry")
    on_time = delivered("telemetry").join(late.select("trip_date").distinct(), "trip_date", "left_semi")
    merged = merged_rows(on_time.select(late.columns).unionByName(late))
    _write_trips(merged, table)
    return backfill_report(spark.read.schema(merged.schema).parquet(table))


def backfill_report(trips: DataFrame) -> DataFrame:
    """Rows and fixes before and after the late rows, for each trip of the merged table that got any."""
    return trips.groupBy(*TRIP_KEY).agg(
        F.count_if("on_time").alias("rows_before"), F.count("*").alias("rows_after"),
        F.count_if("fix_on_time").alias("fixes_before"), F.count_if(has_fix()).alias("fixes_after"),
        F.min("time_stamp").alias("start_time"), F.max("time_stamp").alias("end_time"),
        F.bool_or("late").alias("late")).where("late").drop("late")
