"""Streams equal their batch forms on tables stored as one file or as folders, whatever the order of arrival."""

import os

import pytest
from pyspark.sql import functions as F
from tripwise.sources import load
from tripwise.streaming import feeds


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, sf0001):
    """The tables as folders of three files, the oldest rows in the last one, named by a URI."""
    base = tmp_path_factory.mktemp("tables")
    for name, time in (("nmea_lines", "received_at"), ("sensor_messages", "received_at"), ("ota_chunks", "chunk_time")):
        rows = load(spark, sf0001, name)
        cuts = rows.select(F.unix_micros(time).alias("t")).approxQuantile("t", [0.33, 0.66], 0.01)
        part = F.when(F.unix_micros(time) > cuts[1], 0).when(F.unix_micros(time) > cuts[0], 1).otherwise(2)
        for k in range(3):
            rows.where(part == k).coalesce(1).write.mode("append").parquet(f"file://{base}/{name}.parquet")
    return f"file://{base}"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_download_state_on_folders(spark, folders, sf0001):
    chunks = load(spark, sf0001, "ota_chunks").distinct()
    expected = {tuple(r) for r in chunks.groupBy("camera_id", "firmware_filename", "ota_start_time").agg(F.sum("chunk_bytes")).collect()}
    found = {tuple(r)[:4] for r in feeds.ota_progress_stream(spark, folders).collect()}
    assert found == expected


def test_small_files_share_a_batch(spark, folders, tmp_path, monkeypatch):
    monkeypatch.undo()  # the size of batches as it is outside of tests
    feeds.run_ota_progress_stream(spark, folders, f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    assert [d for d in os.listdir(tmp_path / "state") if d.startswith("batch=")] == ["batch=0"]
