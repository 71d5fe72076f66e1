"""Readings of a single trip: filters at the scan, the same rows as among all trips, slices by position."""

import datetime as dt

from pyspark.sql import functions as F

from tripwise.plans import trips
from tripwise.sources import load


def test_one_trip_equals_its_share_of_all(spark, sf0001):
    every = trips.sensor_readings(load(spark, sf0001, "telemetry")).withColumn("start", F.unix_micros("trip_start")).toPandas()
    found = trips.one_trip_readings(spark, sf0001).toPandas()
    assert len(found)
    per_trip = every.groupby(["camera_id", "start"]).size()
    camera, start = per_trip.index[len(per_trip) // 2]
    when = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(start))
    one = trips.one_trip_readings(spark, sf0001, camera, when)
    own = every[(every.camera_id == camera) & (every.start == start)].sort_values("time_stamp")
    expected = own[one.columns].reset_index(drop=True)
    assert one.toPandas().equals(expected)
    assert trips.one_trip_readings(spark, sf0001, camera, when, 3, 8).toPandas().equals(expected[3:8].reset_index(drop=True))
    above_scan = one._jdf.queryExecution().optimizedPlan().toString().strip().split("\n")[-2]
    assert "Filter" in above_scan and f"= {camera})" in above_scan and "(trip_start" in above_scan
    assert trips.one_trip_readings(spark, sf0001, "no such camera").count() == 0


def test_edges_and_incomplete_rows_go(spark):
    start = dt.datetime(2019, 1, 1, 12)
    row = lambda k, ax="[0.5, 1]", lat=0.0: ("c", start, start + dt.timedelta(seconds=k), start, 1.0, 2.0, lat, 0.0, ax, *["(2.0, 3)"] * 5)
    columns = "camera_id string, trip_start timestamp, time_stamp timestamp, received_at timestamp, speed double, heading double, lat double, lon double, " + ", ".join(f"{c} string" for c in trips.IMU_COLUMNS)
    table = spark.createDataFrame([row(0), row(1), row(2, "[]"), row(3, lat=None), row(4), row(4), row(5)], columns)
    found = trips.sensor_readings(table).orderBy("time_stamp").collect()
    assert [(r["time_stamp"].second, r["ax"], r["gz"]) for r in found] == [(1, 0.5, 2.0), (4, 0.5, 2.0)]
    assert trips.sensor_readings(table.limit(2)).count() == 0
