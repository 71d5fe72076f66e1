"""Track estimates that follow each new reading of a trip.

A track model is fitted to the first part of every trip.  Later readings come
as a stream; the checkpointed state of a trip holds its readings since the fit
and a snapshot of the filter (mean and covariance) after every 64 of them.  A
reading that comes late sends the filter back to the last snapshot before it,
so the estimates are the same for any order of arrival.  Each batch writes the
estimates that changed; that of the last batch counts.
"""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tripwise.operators import smoother as S
from tripwise.operators.trips import ROW_KEY, TRIP_KEY
from tripwise.plans.kalman import measured_position, track_rows
from tripwise.session import scratch_path, ship_by_value
from tripwise.streaming.feeds import _run, latest_state, table_stream

ship_by_value(__name__)

SNAPSHOT_EVERY = 64
READING = np.dtype([("at", "i8"), ("received", "i8"), ("lon", "f8"), ("lat", "f8")])


def follow_trip(key, batches, state):
    """Take up new readings of one trip and give the estimates from the earliest of them on."""
    new = pd.concat(list(batches), ignore_index=True)
    if new.empty:
        return
    if state.exists:
        told, snapshots, noise = (np.frombuffer(part, kind) for part, kind in zip(state.get, (READING, float, float)))
    else:
        told, (snapshots, noise) = np.empty(0, READING), np.split(np.array(new["model"][0], float), [20])
    rows = np.empty(len(new), READING)
    for name in READING.names:
        rows[name] = new[name]
    readings = np.concatenate([told, rows])
    readings = readings[np.lexsort((readings["received"], readings["at"]))]
    readings = readings[np.append(np.diff(readings["at"]) > 0, True)]  # of one time, the last received

    changed = int(np.searchsorted(readings["at"], rows["at"].min()))
    back = changed // SNAPSHOT_EVERY
    snapshots = snapshots.reshape(-1, 20)[: back + 1]
    model = S.unpacked(np.concatenate([snapshots[back], noise]))
    tail = readings[back * SNAPSHOT_EVERY :]
    _, _, x, p = S.run_filter(np.column_stack([tail["lon"], tail["lat"]]), model)
    full = slice(SNAPSHOT_EVERY - 1, None, SNAPSHOT_EVERY)
    snapshots = np.concatenate([snapshots, np.column_stack([x[full], p[full].reshape(-1, 16)])])
    state.update((readings.tobytes(), snapshots.tobytes(), noise.tobytes()))

    first = changed - back * SNAPSHOT_EVERY
    tail = tail[first:]
    frame = pd.DataFrame({"camera_id": key[0], "trip_start": key[1], "time_stamp": pd.to_datetime(tail["at"], unit="us", utc=True), "lon": tail["lon"], "lat": tail["lat"]})
    yield S.track_frame(frame, x[first:], p[first:])


def run_track_updates(telemetry: DataFrame, fitted: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Telemetry stream -> estimates of all readings after the fitted part of their trip, in ``out_dir/batch=<id>``.

    ``fitted`` has the rows of ``fit_tracks``.  Trips without a model are not followed.
    """
    models = fitted.where("model is not null").select(*TRIP_KEY, F.col("time_stamp").alias("fitted_until"), "model")
    readings = telemetry.select(*ROW_KEY, "received_at", *measured_position()).join(models, TRIP_KEY).where("time_stamp > fitted_until")
    readings = readings.select(*TRIP_KEY, F.unix_micros("time_stamp").alias("at"), F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("received"), "lon", "lat", "model")
    estimates = readings.groupBy(*TRIP_KEY).applyInPandasWithState(
        follow_trip, S.TRACK_SCHEMA, "readings binary, snapshots binary, noise binary", "update", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    return _run(estimates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def fit_tracks(spark: SparkSession, base_dir: str, out_dir: str, held_out: int = 300, n_iter: int = 5, inflate: float = 10.0) -> DataFrame:
    """Write the filtered first part of each trip, all but ``held_out`` readings, and read it; its last row holds the model."""
    schema = f"{S.TRACK_SCHEMA}, model array<double>"
    S.per_trip_frames(track_rows(spark, base_dir), S.fitted_trip(held_out, n_iter, inflate), schema).write.parquet(out_dir)
    return spark.read.schema(schema).parquet(out_dir)


def online_kalman(spark: SparkSession, base_dir: str, held_out: int = 300, n_iter: int = 5, inflate: float = 10.0) -> DataFrame:
    """Fit a track filter to all but the last ``held_out`` readings of each trip, then update it by a stream of the others.

    ``phase`` tells the two parts apart.  Trips with fewer than two fixes are left out.
    """
    run_dir = scratch_path(spark, "online-kalman")
    fitted = fit_tracks(spark, base_dir, os.path.join(run_dir, "fitted"), held_out, n_iter, inflate)
    out = os.path.join(run_dir, "updates")
    run_track_updates(table_stream(spark, base_dir, "telemetry"), fitted, out, os.path.join(run_dir, "checkpoint"))
    updates = latest_state(spark, out, ROW_KEY)
    return fitted.drop("model").withColumn("phase", F.lit("fit")).unionByName(updates.withColumn("phase", F.lit("update")))
