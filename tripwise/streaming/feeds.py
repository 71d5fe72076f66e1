"""Structured Streaming jobs over the device feeds.

Every stream reads a table folder as a file source (new files are new
input), keeps its progress and state in a checkpoint folder, and writes
through an exactly-once sink: the file sink's commit log, or a
``foreachBatch`` that overwrites one folder per batch id (so a batch run
again after a failure replaces its own output instead of adding to it).
Jobs are started with ``trigger(availableNow=True)`` by default: they drain
what is there and stop; a restart with the same checkpoint resumes after the
last committed batch.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.messages import parsed_messages, reading_columns
from tripwise.functions.nmea import checked_sentences, rmc_columns
from tripwise.plans.devices import FIX_COLUMNS, SENSOR_COLUMNS, parse_fixes
from tripwise.session import scratch_path
from tripwise.sources import is_folder, load, table_path
from tripwise.sources.schemas import TABLE_SCHEMAS

#: New files that one batch of a stream takes, in bytes.
BATCH_BYTES = 1 << 30
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
FIX_SCHEMA = ("camera_id string, fix_time timestamp, lat double, lon double, "
              "speed_knots double, speed_kmh double")


def table_stream(spark: SparkSession, base_dir: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Stream of table ``name``: the files of its folder as they come, or its one file.

    A batch takes new files of up to ``batch_bytes`` in all, at least one: every
    batch has a cost of its own, however small its files are.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ GPS sentences

def run_nmea_feed(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                  available_now: bool = True):
    """Sentence log stream -> valid fixes as JSON files.

    Fixes may come at any time and in any order, so repeats are left to the
    reader of the files: no state has to remember them, and no row is late.
    """
    fixes = _stream_fixes(table_stream(spark, base_dir, "nmea_lines"))
    writer = (fixes.writeStream.format("json").options(**JSON_TIME).option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def _stream_fixes(lines: DataFrame) -> DataFrame:
    """Valid RMC fixes of a sentence stream."""
    checked = checked_sentences(lines).where(F.col("reason").isNull() & (F.col("type") == "$GPRMC"))
    rmc = checked.select("camera_id", *rmc_columns())
    return rmc.where((F.col("status") == "A") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     & F.col("fix_time").isNotNull()).select(*FIX_COLUMNS)


def nmea_feed(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the sentence log into JSON fix files, then read each fix once."""
    run_dir = run_dir or scratch_path(spark, "nmea-feed")
    run_nmea_feed(spark, base_dir, os.path.join(run_dir, "fixes"), os.path.join(run_dir, "checkpoint"))
    return spark.read.schema(FIX_SCHEMA).options(**JSON_TIME).json(os.path.join(run_dir, "fixes")).distinct()


def parsed_fix_export(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write valid fixes as JSON files into a new folder named by the run's start time."""
    out_root = out_root or scratch_path(spark, "fix-export")
    started = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    folder = os.path.join(out_root, f"fixes-{started}")
    parse_fixes(load(spark, base_dir, "nmea_lines")).write.mode("errorifexists").options(**JSON_TIME).json(folder)
    return spark.read.schema(FIX_SCHEMA).options(**JSON_TIME).json(folder)


# ------------------------------------------------------------------ sensor messages

def run_sensor_feed(spark: SparkSession, base_dir: str, table_dir: str, quarantine_dir: str,
                    checkpoint: str, available_now: bool = True):
    """Message stream -> typed table partitioned by date, bad messages to quarantine.

    Every delivery is written with a ``message_id``; ``first_delivered``
    reads each message once.
    """
    parsed = parsed_messages(table_stream(spark, base_dir, "sensor_messages"))
    good = _delivered(parsed).withColumn("date", F.to_date("received_at"))
    bad = parsed.where(~F.col("good")).select("topic", "received_at", "payload")
    q1 = _run(good.writeStream.format("parquet").partitionBy("date").option("path", table_dir)
              .option("checkpointLocation", os.path.join(checkpoint, "table")), available_now)
    q2 = _run(bad.writeStream.format("parquet").option("path", quarantine_dir)
              .option("checkpointLocation", os.path.join(checkpoint, "quarantine")), available_now)
    return q1, q2


def _delivered(parsed: DataFrame) -> DataFrame:
    """Typed rows of good messages; redeliveries share the ``message_id``, a digest of topic and payload."""
    digest = F.sha2(F.concat_ws("\n", "topic", "payload"), 256).alias("message_id")
    return (parsed.where(F.col("good"))
            .select(digest, "camera_id", "kind", "received_at", *reading_columns())
            .select("message_id", *SENSOR_COLUMNS))


def first_delivered(rows: DataFrame) -> DataFrame:
    """Each message once, as it was first received."""
    first = rows.groupBy("message_id").agg(F.min_by(F.struct(*SENSOR_COLUMNS), "received_at").alias("r"))
    return first.select("r.*")


def sensor_feed(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the device messages into the typed table, then read each message once."""
    run_dir = run_dir or scratch_path(spark, "sensor-feed")
    table = os.path.join(run_dir, "table")
    run_sensor_feed(spark, base_dir, table, os.path.join(run_dir, "quarantine"), os.path.join(run_dir, "checkpoint"))
    return first_delivered(spark.read.schema(f"message_id string, {_sensor_schema()}, date date").parquet(table))


def run_device_feed_sink(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                         available_now: bool = True):
    """Republish parsed sensor rows as one JSON object per line; redeliveries share a ``message_id``."""
    rows = _delivered(parsed_messages(table_stream(spark, base_dir, "sensor_messages")))
    out = rows.select(F.to_json(F.struct("message_id", *SENSOR_COLUMNS), JSON_TIME).alias("value"))
    writer = (out.writeStream.format("text").option("path", out_dir)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def device_feed_sink(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the republishing stream and read the JSON lines back, each message once."""
    run_dir = run_dir or scratch_path(spark, "device-feed")
    out = os.path.join(run_dir, "messages")
    run_device_feed_sink(spark, base_dir, out, os.path.join(run_dir, "checkpoint"))
    lines = spark.read.text(out)
    parsed = lines.select(F.from_json("value", f"message_id string, {_sensor_schema()}", JSON_TIME).alias("r"))
    return first_delivered(parsed.select("r.*")).select("camera_id", "kind", "received_at", "message")


def _sensor_schema() -> str:
    numbers = ", ".join(f"{c} double" for c in SENSOR_COLUMNS[3:15])
    return (f"camera_id string, kind string, received_at timestamp, {numbers}, message string, "
            "emergency_call boolean, gps_time timestamp")


# ------------------------------------------------------------------ firmware downloads

def run_ota_progress_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                            available_now: bool = True):
    """Chunk stream -> running state per (camera, file, download start), update mode.

    Chunks may come late by any time, so the state of repeats is kept.

    Each micro-batch's changed keys are written to ``out_dir/batch=<id>``
    (overwritten if that batch runs again); the current state of a key is
    its row in the highest batch.
    """
    chunks = table_stream(spark, base_dir, "ota_chunks").dropDuplicates()
    state = chunks.groupBy("camera_id", "firmware_filename", "ota_start_time").agg(
        F.sum("chunk_bytes").alias("downloaded"), F.max("total_size").alias("size"),
        F.max("chunk_time").alias("last_chunk"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def latest_state(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    """Current rows of an update-mode output: per key, the row of the highest batch."""
    rows = spark.read.parquet(out_dir)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch")


def ota_progress_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the download-state stream and return the final state per download."""
    run_dir = run_dir or scratch_path(spark, "ota-stream")
    out = os.path.join(run_dir, "state")
    run_ota_progress_stream(spark, base_dir, out, os.path.join(run_dir, "checkpoint"))
    key = ["camera_id", "firmware_filename", "ota_start_time"]
    cur = latest_state(spark, out, key)
    percent = F.round(F.try_divide(F.col("downloaded").cast("double"), F.col("size")) * 100.0, 2)
    return cur.select(*key, F.col("downloaded").cast("bigint"), F.col("size").cast("bigint"),
                      percent.alias("percent"), "last_chunk",
                      (F.col("downloaded") >= F.col("size")).alias("complete"))
