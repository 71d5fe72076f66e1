"""Where vehicles will be next, forecast while their readings arrive.

A forecast carries on from the last fix at the speed and in the direction of
the last few fixes.  The checkpointed state of a trip holds its readings, so a
reading that comes late takes its place in time: forecasts from there on are
made anew, and each batch writes those that may have changed.  That of the
last batch counts, so the result is the same for any order of arrival.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tripwise.functions.geo import equirect_distance, has_fix
from tripwise.operators.trips import ROW_KEY, TRIP_KEY
from tripwise.session import scratch_path, ship_by_value
from tripwise.streaming.feeds import _run, latest_state, table_stream

ship_by_value(__name__)

#: Fixes that a vehicle's speed and direction are taken from.
RECENT_FIXES = 5
READING = np.dtype([("at", "i8"), ("received", "i8"), ("lat", "f8"), ("lon", "f8")])
FORECAST_SCHEMA = "camera_id string, trip_start timestamp, time_stamp timestamp, pred_lat double, pred_lon double, actual_lat double, actual_lon double"


def carried_on(at: np.ndarray, place: np.ndarray, ahead: int) -> np.ndarray:
    """Forecast positions ``ahead`` after each of the ascending times ``at``; NaN before the first fix.

    ``place`` has a row (lat, lon) for each time, NaN without a fix.  The
    velocity is the slope of a least-squares line through the last fixes.
    """
    fixed = ~np.isnan(place[:, 0])
    out = np.full(place.shape, np.nan)
    if not fixed.any():
        return out
    times, fixes = at[fixed], place[fixed]
    recent = np.arange(len(times))[:, None] - np.arange(RECENT_FIXES)
    there, recent = recent >= 0, np.maximum(recent, 0)
    passed = (times[recent] - times[:, None]) * there / 1e6
    passed = (passed - passed.sum(1, keepdims=True) / there.sum(1, keepdims=True)) * there
    spread = (passed**2).sum(1)
    moved = fixes[recent] - fixes[:, None]
    velocity = (passed[..., None] * moved).sum(1) / np.where(spread > 0, spread, np.inf)[:, None]
    last = np.cumsum(fixed) - 1
    known = last >= 0
    last = last[known]
    out[known] = fixes[last] + velocity[last] * ((at[known] + ahead - times[last]) / 1e6)[:, None]
    return out


def follow_vehicle(ahead: int):
    """State function of one trip for forecasts ``ahead`` microseconds from each reading."""

    def follow(key, batches, state):
        new = pd.concat(list(batches), ignore_index=True)
        if new.empty:
            return
        rows = np.empty(len(new), READING)
        for name in READING.names:
            rows[name] = new[name]
        told = np.frombuffer(state.get[0], READING) if state.exists else np.empty(0, READING)
        readings = np.concatenate([told, rows])
        readings = readings[np.lexsort([readings[name] for name in ("lon", "lat", "received", "at")])]
        readings = readings[np.append(np.diff(readings["at"]) > 0, True)]  # of one time, the last received
        state.update((readings.tobytes(),))

        at, place = readings["at"], np.column_stack([readings["lat"], readings["lon"]])
        forecast = carried_on(at, place, ahead)
        target = np.minimum(np.searchsorted(at, at + ahead), len(at) - 1)
        actual = np.where((at[target] == at + ahead)[:, None], place[target], np.nan)
        # a new reading is also the actual position for a forecast made before it
        changed = slice(np.searchsorted(at, rows["at"].min() - ahead), None)
        numbers = np.column_stack([forecast, actual])[changed]
        found = pd.DataFrame(numbers, columns=["pred_lat", "pred_lon", "actual_lat", "actual_lon"])
        found.insert(0, "time_stamp", pd.to_datetime(at[changed], unit="us", utc=True))
        found.insert(0, "trip_start", key[1])
        found.insert(0, "camera_id", key[0])
        yield found

    return follow


def run_forecasts(telemetry: DataFrame, out_dir: str, checkpoint: str, ahead: int = 10, available_now: bool = True):
    """Telemetry stream -> forecasts ``ahead`` seconds from each reading, in ``out_dir/batch=<id>``."""
    position = [F.when(has_fix(), F.col(c)).alias(c) for c in ("lat", "lon")]
    readings = telemetry.where(" and ".join(f"{c} is not null" for c in ROW_KEY))
    readings = readings.select(*TRIP_KEY, F.unix_micros("time_stamp").alias("at"), F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("received"), *position)
    forecasts = readings.groupBy(*TRIP_KEY).applyInPandasWithState(
        follow_vehicle(ahead * 1_000_000), FORECAST_SCHEMA, "readings binary", "update", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return _run(forecasts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def next_location(spark: SparkSession, base_dir: str, ahead: int = 10, run_dir: str | None = None) -> DataFrame:
    """Forecast of each vehicle's position ``ahead`` seconds from every reading, and how many metres it was off.

    Rows start at a trip's first fix; readings without a fix have a forecast,
    too.  Without a fix at exactly the target time, the actual position and
    the error are null.  A run again with the same ``run_dir`` goes on where
    the last one stopped.
    """
    run_dir = run_dir or scratch_path(spark, "next-location")
    out = os.path.join(run_dir, "forecasts")
    run_forecasts(table_stream(spark, base_dir, "telemetry"), out, os.path.join(run_dir, "checkpoint"), ahead)
    found = latest_state(spark, out, ROW_KEY).where("pred_lat is not null")
    target = F.timestamp_micros(F.unix_micros("time_stamp") + ahead * 1_000_000)
    error = equirect_distance(F.col("actual_lat"), F.col("actual_lon"), F.col("pred_lat"), F.col("pred_lon"))
    return found.select(*ROW_KEY, target.alias("target_time"), "pred_lat", "pred_lon", "actual_lat", "actual_lon", error.alias("error_m"))
