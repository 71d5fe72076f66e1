"""Live zone alerts: enter and leave events as telemetry arrives.

The stream is the telemetry table read as files arrive; zones are a fixed
table joined to every micro-batch (the grid-cell lookup of the batch job,
broadcast after its size check), so each row carries the sorted names of
the zones it is near.  Rows are then grouped by camera into a stateful
function (``applyInPandasWithState``) whose state, kept in the checkpoint,
holds for that camera

* the largest ``time_stamp`` seen so far: a row whose time stamp is more
  than ``late_limit`` before it (in arrival order) is dropped and never
  alerts;
* for every trip still open, its rows (time stamp, arrival, near zones or
  no fix) and the alerts already published for it, per zone;
* for every closed trip that ended near a zone, the near zones of its last
  fixed row, which is all that a later row of that trip needs.

A trip is closed once its last row is more than ``late_limit`` before the
camera's largest time stamp: no accepted row can land before its end any
more.  Each batch re-derives the alerts of the trips it touched from their
rows (the latest arrival wins for a repeated time stamp) and publishes the
difference to what was published before: new or changed alerts with
``active = true``, withdrawn ones with ``active = false``.  Batches are
written by ``foreachBatch`` to one folder per batch id, overwritten when a
batch runs again after a failure, so a restart from the checkpoint neither
repeats nor loses alerts.  The current alerts are, per alert key, the row
of the highest batch, kept when active.

State is per camera because the lateness rule is per camera.  It holds the
rows of the trips that are still open, which cover at most ``late_limit`` of
time stamps per trip beyond its closed part, and a few names for each trip
that ended near a zone, however long ago: such a trip may still go on.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tripwise.functions.geo import has_fix
from tripwise.operators.geofence import DEFAULT_RADIUS_M, with_near_zones
from tripwise.session import scratch_path, ship_by_value
from tripwise.sources import is_folder, load
from tripwise.streaming.feeds import table_stream

ship_by_value(__name__)

LATE_LIMIT_S = 2 * 3600
ALERT_KEY = ["camera_id", "trip_start", "zone", "time_stamp"]
ALERT_SCHEMA = ("camera_id string, trip_start timestamp, zone string, time_stamp timestamp, "
                "kind string, active boolean")
STATE_SCHEMA = "max_ts long, trips string"


def _alerts_of(rows: dict, last_near: list | None) -> dict:
    """Alerts {(zone, ts): kind} of one trip's rows, after a predecessor set."""
    prev = set(last_near) if last_near is not None else set()
    out = {}
    for ts in sorted(rows):
        near = rows[ts][1]
        if near is None:
            continue
        cur = set(near)
        for z in cur - prev:
            out[(z, ts)] = "enter"
        for z in prev - cur:
            out[(z, ts)] = "leave"
        prev = cur
    return out


def _last_fixed(rows: dict, last_near: list | None):
    for ts in sorted(rows, reverse=True):
        if rows[ts][1] is not None:
            return ts, rows[ts][1]
    return None, last_near


def alert_state_fn(late_limit_s: int = LATE_LIMIT_S):
    """The per-camera state function (see the module description)."""
    late_us = late_limit_s * 1_000_000

    def fn(key, batches, state):
        camera = key[0]
        if state.exists:
            max_ts, trips_text = state.get
            trips = json.loads(trips_text)
        else:
            max_ts, trips = None, {}
        frames = [b for b in batches if len(b)]
        new = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
        touched = set()
        if len(new):
            new = new.sort_values(["recv_us", "ts_us"], kind="stable").reset_index(drop=True)
            ts = new["ts_us"].to_numpy(np.int64)
            running = np.maximum.accumulate(ts)
            # the first row of a camera without state has nothing before it
            first = ts[0] if max_ts is None else max_ts
            before = np.maximum(np.concatenate([[first], running[:-1]]), first)
            keep = ~(before - ts > late_us)
            top = int(running[-1]) if max_ts is None else max(int(max_ts), int(running[-1]))
            max_ts = top
            for row in new[keep].itertuples(index=False):
                trip = trips.setdefault(str(row.trip_us), {"rows": {}, "pub": {}, "last": None, "closed": False})
                if trip["closed"]:
                    trip.update(closed=False, rows={}, pub={})
                cur = trip["rows"].get(str(row.ts_us))
                if cur is None or row.recv_us >= cur[0]:
                    near = None if row.near is None else [str(z) for z in row.near]
                    trip["rows"][str(row.ts_us)] = [int(row.recv_us), near]
                touched.add(str(row.trip_us))
        out = []
        for trip_us in sorted(touched):
            trip = trips[trip_us]
            rows = {int(k): v for k, v in trip["rows"].items()}
            now = {f"{z}|{t}": k for (z, t), k in _alerts_of(rows, trip["last"]).items()}
            before_pub = trip["pub"]
            for k, kind in now.items():
                if before_pub.get(k) != kind:
                    out.append((trip_us, k, kind, True))
            for k, kind in before_pub.items():
                if k not in now:
                    out.append((trip_us, k, kind, False))
            trip["pub"] = now
        for trip_us in list(trips):
            trip = trips[trip_us]
            rows = {int(k): v for k, v in trip["rows"].items()}
            end = max(rows) if rows else trip.get("end")
            if not trip["closed"] and end is not None and max_ts - end > late_us:
                _, near = _last_fixed(rows, trip["last"])
                if near:
                    trips[trip_us] = {"rows": {}, "pub": {}, "last": near, "closed": True, "end": end}
                else:  # the same as a trip that was never seen
                    del trips[trip_us]
        if trips or max_ts is not None:
            state.update((max_ts, json.dumps(trips, separators=(",", ":"))))
        if not out:
            return
        trip_us = np.array([int(t) for t, _, _, _ in out], dtype=np.int64)
        zones = [k.rsplit("|", 1)[0] for _, k, _, _ in out]
        stamps = np.array([int(k.rsplit("|", 1)[1]) for _, k, _, _ in out], dtype=np.int64)
        yield pd.DataFrame({
            "camera_id": camera,
            "trip_start": pd.to_datetime(trip_us, unit="us", utc=True),
            "zone": zones,
            "time_stamp": pd.to_datetime(stamps, unit="us", utc=True),
            "kind": [k for _, _, k, _ in out],
            "active": [a for _, _, _, a in out],
        })

    return fn


def near_rows(rows: DataFrame, zones: DataFrame, default_radius_m: int = DEFAULT_RADIUS_M) -> DataFrame:
    """Rows as (camera, trip and time in microseconds, arrival, near zones or null without a fix)."""
    keyed = rows.select("camera_id", "trip_start", "time_stamp", "received_at", "lat", "lon")
    fixed = keyed.where(has_fix())
    near = with_near_zones(fixed.select("camera_id", "trip_start", "time_stamp", "received_at", "lat", "lon"),
                           zones, default_radius_m)
    unfixed = keyed.where(~has_fix()).withColumn(
        "near_zones", F.lit(None).cast("array<string>"))
    both = near.unionByName(unfixed)
    return both.select("camera_id", F.unix_micros("trip_start").alias("trip_us"),
                       F.unix_micros("time_stamp").alias("ts_us"),
                       F.unix_micros("received_at").alias("recv_us"), F.col("near_zones").alias("near"))


def run_live_alerts(stream: DataFrame, zones: DataFrame, out_dir: str, checkpoint: str,
                    late_limit_s: int = LATE_LIMIT_S, default_radius_m: int = DEFAULT_RADIUS_M,
                    available_now: bool = True):
    """Start the alert stream over a telemetry stream; alerts go to ``out_dir/batch=<id>``."""
    keyed = stream.where(F.col("camera_id").isNotNull() & F.col("trip_start").isNotNull()
                         & F.col("time_stamp").isNotNull() & F.col("received_at").isNotNull())
    alerts = near_rows(keyed, zones, default_radius_m).groupBy("camera_id").applyInPandasWithState(
        alert_state_fn(late_limit_s), ALERT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = (alerts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts in force: per alert key the row of the highest batch, if active."""
    if not is_folder(spark, out_dir):
        return spark.createDataFrame([], ALERT_SCHEMA).drop("active")
    rows = spark.read.parquet(out_dir)
    latest = Window.partitionBy(*ALERT_KEY).orderBy(F.col("batch").desc())
    return (rows.withColumn("_n", F.row_number().over(latest)).where((F.col("_n") == 1) & F.col("active"))
            .select(*ALERT_KEY, "kind"))


def live_geofence_alerts(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the alert stream over the telemetry table, then return the alerts in force."""
    run_dir = run_dir or scratch_path(spark, "live-alerts")
    out = os.path.join(run_dir, "alerts")
    run_live_alerts(table_stream(spark, base_dir, "telemetry"), load(spark, base_dir, "zones"), out,
                    os.path.join(run_dir, "checkpoint"))
    return current_alerts(spark, out)


def late_filtered(telemetry: DataFrame, late_limit_s: int = LATE_LIMIT_S) -> DataFrame:
    """Batch form of the lateness rule: rows not more than ``late_limit_s``
    behind the largest earlier time stamp of their camera, in arrival order."""
    order = (Window.partitionBy("camera_id").orderBy("received_at", "time_stamp")
             .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.max("time_stamp").over(order)
    late = F.unix_micros(prev) - F.unix_micros("time_stamp") > late_limit_s * 1_000_000
    return telemetry.withColumn("_late", F.coalesce(late, F.lit(False))).where(~F.col("_late")).drop("_late")
