"""The latest known state of every device, from all its live feeds.

Messages, GPS messages and GPS sentences are read as one stream.  A message
that is delivered again counts at its earliest arrival, whichever delivery is
seen first, so the checkpointed state keeps one small row per message of a
device, and one row for all its sentences.  Each batch writes the rows that
changed.  The newest value of each field is then taken per device; this gives
the same state for any order of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.messages import parsed_messages, reading_columns
from tripwise.functions.nmea import checked_sentences, degrees_of, rmc_columns
from tripwise.session import scratch_path
from tripwise.streaming.feeds import _run, latest_state, table_stream

READINGS = ["temperature", "pressure", "humidity"]
TOLD = ["received_at", "lat", "lon", *READINGS, "emergency_call"]


def _message_rows(messages: DataFrame) -> DataFrame:
    """What each good message tells; of its deliveries, the earliest has the highest ``order``."""
    parsed = parsed_messages(messages).where("good").select("*", *reading_columns())
    lat = degrees_of(F.try_element_at("p.Location", F.lit(1)), F.col("p.NS"), "S")
    lon = degrees_of(F.try_element_at("p.Location", F.lit(2)), F.col("p.EW"), "W")
    placed = (F.col("kind") == "gps") & lat.isNotNull() & lon.isNotNull()
    parsed = parsed.withColumns({"lat": F.when(placed, lat), "lon": F.when(placed, lon)})
    message_id = F.sha2(F.concat_ws("\n", "topic", "payload"), 256)
    return parsed.select("camera_id", message_id.alias("message_id"), (-F.unix_micros("received_at")).alias("order"), *TOLD)


def _sentence_rows(lines: DataFrame) -> DataFrame:
    """Positions of valid fixes; they share one ``message_id``, and the latest has the highest ``order``."""
    checked = checked_sentences(lines).where(F.col("reason").isNull() & (F.col("type") == "$GPRMC"))
    fixes = checked.select("camera_id", "received_at", *rmc_columns())
    fixes = fixes.where("status = 'A' and lat is not null and lon is not null and fix_time is not null")
    unknown = [F.lit(None).cast("double").alias(c) for c in READINGS] + [F.lit(None).cast("boolean").alias("emergency_call")]
    return fixes.select("camera_id", F.lit("sentence").alias("message_id"), F.unix_micros("received_at").alias("order"), "received_at", "lat", "lon", *unknown)


def run_device_state(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """All three feeds -> what each message tells, one folder per batch, overwritten if the batch runs again."""
    rows = _message_rows(table_stream(spark, base_dir, "sensor_messages"))
    rows = rows.unionByName(_message_rows(table_stream(spark, base_dir, "gps_messages")))
    rows = rows.unionByName(_sentence_rows(table_stream(spark, base_dir, "nmea_lines"))).where("camera_id is not null")
    state = rows.groupBy("camera_id", "message_id").agg(F.max(F.struct("order", *TOLD)).alias("told"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = state.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def newest_values(told: DataFrame) -> DataFrame:
    """Per camera, the latest received value of each field of ``told`` (camera_id and ``TOLD``) that isn't null."""
    newest = lambda value, known: F.max_by(value, F.when(F.col(known).isNotNull(), F.col("received_at")))
    return told.groupBy("camera_id").agg(
        F.max("received_at").alias("last_seen"), newest("received_at", "lat").alias("fix_at"),
        newest(F.struct("lat", "lon"), "lat").alias("place"), *[newest(c, c).alias(c) for c in READINGS],
        F.max(F.when(F.col("emergency_call"), F.col("received_at"))).alias("last_emergency"),
    ).select("camera_id", "last_seen", "fix_at", "place.lat", "place.lon", *READINGS, "last_emergency")


def device_latest_state(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the state stream over all feeds and return the latest known state of every device."""
    run_dir = run_dir or scratch_path(spark, "device-state")
    out = os.path.join(run_dir, "state")
    run_device_state(spark, base_dir, out, os.path.join(run_dir, "checkpoint"))
    return newest_values(latest_state(spark, out, ["camera_id", "message_id"]).select("camera_id", "told.*"))
