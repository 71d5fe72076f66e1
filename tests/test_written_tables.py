"""Jobs that write tables leave them complete."""

import datetime as dt

from pyspark.sql import functions as F

from tripwise.plans import trips
from tripwise.sources import load


def test_clean_trips_and_quarantine(spark, odd_dir, tmp_path):
    raw = load(spark, odd_dir, "telemetry")
    keyless = raw.limit(3).withColumn("camera_id", F.lit(None).cast("string"))
    raw.unionByName(keyless).write.parquet(f"{tmp_path}/telemetry.parquet")
    found = trips.telemetry_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 3
    written = spark.read.parquet(f"{tmp_path}/out/trips")
    assert found.exceptAll(trips.clean_trip_rows(raw)).isEmpty() and found.count() == written.count() > 0
    assert written.where(F.col("trip_date") != F.to_date("trip_start")).isEmpty()
