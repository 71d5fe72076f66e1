"""Streaming zone alerts equal the batch alerts on the rows the lateness
rule keeps, also when the stream is stopped and restarted halfway."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripwise.functions.geo import has_fix
from tripwise.operators.geofence import with_near_zones
from tripwise.operators.trips import ROW_KEY, kept_rows
from tripwise.plans.geofence import near_transitions
from tripwise.sources import load
from tripwise.sources.schemas import TABLE_SCHEMAS
from tripwise.streaming.alerts import current_alerts, late_filtered, run_live_alerts


def _batch_alerts(telemetry, zones):
    points = kept_rows(late_filtered(telemetry)).where(has_fix()).select(*ROW_KEY, "lat", "lon")
    return near_transitions(with_near_zones(points, zones))


def _by_arrival(telemetry, pieces):
    """The table split by arrival into ``pieces`` numbered parts, oldest first."""
    return telemetry.withColumn("_p", F.ntile(pieces).over(Window.orderBy("received_at", "time_stamp")))


def _write_piece(ranked, p, folder):
    ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _late_copy(telemetry):
    """A made-up repeat of one trip's first rows, sent three hours after the
    camera's last row: far beyond the lateness limit, so it must never alert."""
    first = telemetry.orderBy("received_at").limit(1).select("camera_id").first()["camera_id"]
    rows = telemetry.where(F.col("camera_id") == first)
    last = rows.agg(F.max("received_at")).first()[0]
    return (rows.orderBy("time_stamp").limit(20)
            .withColumn("trip_start", F.col("trip_start") - F.expr("INTERVAL 1 DAY"))
            .withColumn("time_stamp", F.col("time_stamp") - F.expr("INTERVAL 1 DAY"))
            .withColumn("received_at", F.lit(last) + F.expr("INTERVAL 3 HOURS")))


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_stream_with_restart_equals_batch(spark, request, which):
    base = request.getfixturevalue(which)
    telemetry = load(spark, base, "telemetry")
    telemetry = telemetry.unionByName(_late_copy(telemetry))
    zones = load(spark, base, "zones")
    work = tempfile.mkdtemp(prefix="live-alerts-test-")
    ranked = _by_arrival(telemetry, 4)
    feed = os.path.join(work, "feed")
    out, ckpt = os.path.join(work, "alerts"), os.path.join(work, "ckpt")

    def run():
        stream = (spark.readStream.schema(TABLE_SCHEMAS["telemetry"]).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(feed))
        run_live_alerts(stream, zones, out, ckpt)

    for p in (1, 2):
        _write_piece(ranked, p, feed)
    run()
    for p in (3, 4):
        _write_piece(ranked, p, feed)
    run()
    cols = ["camera_id", "trip_start", "zone", "time_stamp", "kind"]
    got, want = _rows(current_alerts(spark, out), cols), _rows(_batch_alerts(telemetry, zones), cols)
    assert len(want) > 0
    assert got == want


class _State:
    """Keeps what the state function puts in, like the stream's own state."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_a_trip_that_goes_on_after_days_still_leaves_its_zone():
    import pandas as pd

    from tripwise.streaming.alerts import alert_state_fn

    hour = 3600 * 1_000_000
    fn, state, alerts = alert_state_fn(), _State(), []
    for trip, at, near in ((1, 0, ["depot"]), (2, 10, []), (3, 40, ["gate"]), (2, 41, []), (1, 80, [])):
        rows = pd.DataFrame({"trip_us": [trip], "ts_us": [at * hour], "recv_us": [at * hour], "near": [near]})
        for out in fn(("camera",), [rows], state):
            alerts += zip(out["zone"], out["kind"], out["active"])
    assert alerts == [("depot", "enter", True), ("gate", "enter", True), ("depot", "leave", True)]
