"""Forecasts of positions: accuracy, late readings and a restart; the trips written here are made up."""

import datetime as dt
import math
import random

from tripwise.sources import load
from tripwise.streaming import forecast

START = dt.datetime(2019, 5, 1, 8)
SCHEMA = "camera_id string, trip_start timestamp, time_stamp timestamp, received_at timestamp, lat double, lon double"


def _drive(camera, seconds, lost=()):
    """North-east at a steady speed, about 14 m a second."""
    for k in range(seconds):
        place = (0.0, 0.0) if k in lost else (round(37.5 + k * 1e-4, 6), round(127.0 + k * 1e-4, 6))
        yield camera, START, START + dt.timedelta(seconds=k), START + dt.timedelta(seconds=k + 1), *place


def _write(spark, base, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/telemetry.parquet")


def _rows(df):
    return {(r["camera_id"], r["time_stamp"]): r for r in df.collect()}


def test_any_order_and_a_restart_give_the_same_forecasts(spark, tmp_path):
    rows = [*_drive("a", 90, lost=(0, 1, 40, 41, 42)), *_drive("b", 1), *_drive("c", 5, lost=range(5))]
    wrong = [(*r[:3], START, 38.0, 128.0) for r in rows[10:80:9]]  # same times, received earlier
    _write(spark, f"{tmp_path}/sorted", rows)
    plain = _rows(forecast.next_location(spark, f"file://{tmp_path}/sorted"))

    shuffled = rows + wrong + rows[::4]
    random.Random(1).shuffle(shuffled)
    for part in (shuffled[:30], shuffled[30:]):
        for half in (part[::2], part[1::2]):
            _write(spark, f"{tmp_path}/late", half)
        found = forecast.next_location(spark, f"file://{tmp_path}/late", run_dir=f"{tmp_path}/run")
    assert _rows(found) == plain

    assert len(plain) == 88 + 1  # from the first fix on, none for a trip without one
    alone = plain["b", START]
    assert (alone["pred_lat"], alone["pred_lon"], alone["actual_lat"], alone["error_m"]) == (37.5, 127.0, None, None)
    for k in range(2, 90):
        row = plain["a", START + dt.timedelta(seconds=k)]
        assert row["target_time"] == START + dt.timedelta(seconds=k + 10)
        assert (row["actual_lat"] is None) == (k + 10 in (40, 41, 42) or k + 10 >= 90)
        if k >= 4:
            assert math.isclose(row["pred_lat"], 37.5 + (k + 10) * 1e-4, abs_tol=1e-6)
            assert row["error_m"] is None or row["error_m"] < 0.5


def test_later_readings_change_no_forecast(spark, tmp_path):
    rows = list(_drive("a", 60))
    _write(spark, f"{tmp_path}/all", rows)
    _write(spark, f"{tmp_path}/first", rows[:30])
    both = [_rows(forecast.next_location(spark, f"file://{tmp_path}/{name}")) for name in ("all", "first")]
    assert len(both[1]) == 30
    for key, row in both[1].items():
        assert both[0][key]["pred_lat"] == row["pred_lat"] and both[0][key]["pred_lon"] == row["pred_lon"]


def test_telemetry(spark, sf001):
    found = forecast.next_location(spark, sf001).where("error_m is not null").collect()
    fixes = {r[:3]: r[3:] for r in load(spark, sf001, "telemetry").select("camera_id", "trip_start", "time_stamp", "lat", "lon").where("lat <> 0").collect()}
    still = 0.0
    known = [r for r in found if r[:3] in fixes]
    for r in known:
        lat, lon = fixes[r[:3]]
        still += math.hypot(r["actual_lat"] - lat, (r["actual_lon"] - lon) * math.cos(math.radians(lat))) * 6371008.8 * math.pi / 180
    assert len(known) > 100 and sum(r["error_m"] for r in known) < still / 2
