"""Emergency alerts from the messages of devices, as they arrive.

The stream appends every button press to a table.  A press that comes late may
take the place of an alert just after it, so the alerts are taken from all
presses so far; presses are rare next to messages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripwise.plans.devices import button_presses, debounce
from tripwise.session import scratch_path
from tripwise.streaming.feeds import _run, table_stream


def run_presses(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Message stream -> one row (camera_id, received_at) per message that reports a pressed button."""
    presses = button_presses(table_stream(spark, base_dir, "sensor_messages"))
    return _run(presses.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint), available_now)


def emergency_alerts(spark: SparkSession, base_dir: str, seconds: float = 1.0, run_dir: str | None = None) -> DataFrame:
    """Run the stream of presses and return one alert per press, debounced within ``seconds`` per device."""
    run_dir = run_dir or scratch_path(spark, "emergencies")
    out = os.path.join(run_dir, "presses")
    run_presses(spark, base_dir, out, os.path.join(run_dir, "checkpoint"))
    return debounce(spark.read.schema("camera_id string, received_at timestamp").parquet(out), seconds=seconds)
