"""The live trip log equals trips cut in plain Python, for any order of arrival; all sentences here are made up."""

import datetime as dt
import math
import random

import pytest

from tripwise.streaming.trip_log import live_trip_log

START = dt.datetime(2019, 5, 1, 22)


def _rmc(at, lat, lon, knots):
    when = START + dt.timedelta(seconds=at)
    place = lambda v, width: f"{int(v) * 100 + (v % 1) * 60:0{width}.4f}"
    body = f"GPRMC,{when:%H%M%S}.00,A,{place(lat, 9)},N,{place(lon, 10)},E,{knots},,{when:%d%m%y},,,A"
    check = 0
    for c in body:
        check ^= ord(c)
    return f"${body}*{check:02X}"


def _read(text):
    return int(float(text) / 100) + float(text) % 100 / 60


def _expected(lines, gap):
    first = {}
    for camera, received, at, line in lines:
        first[camera, at, line] = min(received, first.get((camera, at, line), received))
    latest = {}
    for (camera, at, line), received in first.items():
        latest[camera, at] = max((received, line), latest.get((camera, at), (-1, "")))
    out, previous = {}, None
    for (camera, at), (_, line) in sorted(latest.items()):
        parts = line.split(",")
        lat, lon, speed = _read(parts[3]), _read(parts[5]), float(parts[7]) * 1.852 if parts[7] else None
        if previous and previous[0] == camera and at - previous[1] <= gap:
            east = math.radians(lon - previous[3]) * math.cos(math.radians((lat + previous[2]) / 2))
            trip[0], trip[1], trip[4], trip[5], trip[6] = at, trip[1] + 1, lat, lon, trip[6] + 6371.0088 * math.hypot(east, math.radians(lat - previous[2]))
            trip[7] = max([s for s in (trip[7], speed) if s is not None], default=None)
        else:
            out[camera, at] = trip = [at, 1, lat, lon, lat, lon, 0.0, speed]
        previous = camera, at, lat, lon
    return out


def test_late_fixes_join_trips(spark, tmp_path):
    rng = random.Random(3)
    lines = []
    for camera in "abc":
        for at in sorted(rng.sample(range(0, 200_000, 50), 900)):  # three days; a gap of 300 s now and then
            for k in range(1 + (at % 400 == 0)):  # some times have two different fixes
                line = _rmc(at, 37 + rng.random() / 10, 127 + rng.random() / 10, rng.choice(["", round(rng.random() * 50, 1)]))
                arrivals = rng.sample(range(10**6), 1 + (at % 600 == 0))  # and some sentences come twice
                lines += [(camera, received, at, line) for received in arrivals]
    rng.shuffle(lines)
    run, base = str(tmp_path / "run"), f"file://{tmp_path}"
    for upto in (len(lines) // 3, len(lines)):  # the second run joins trips of the first
        part = lines[:upto] if upto < len(lines) else lines[len(lines) // 3 :]
        rows = [(camera, START + dt.timedelta(seconds=received), line) for camera, received, _, line in part] + [("a", START, "$GPRMC,broken")]
        for half in (rows[::2], rows[1::2]):
            spark.createDataFrame(half, "camera_id string, received_at timestamp, line string").coalesce(1).write.mode("append").parquet(f"{base}/nmea_lines.parquet")
        found = {(r[0], (r[1] - START).total_seconds()): [(r[2] - START).total_seconds(), *r[3:]] for r in live_trip_log(spark, base, run_dir=run).collect()}
        expected = _expected(lines[:upto], 300)
        assert found.keys() == expected.keys() and len(found) > 10
        for key, own in found.items():
            assert own == pytest.approx(expected[key], abs=1e-9), key
