"""Late rows complete the trip table, and running again changes nothing."""

from tripwise.streaming import backfill


def test_running_again_changes_nothing(spark, sf0001, tmp_path):
    rows = lambda: sorted(map(repr, backfill.trip_backfill(spark, sf0001, str(tmp_path)).collect()))
    first = rows()
    assert first and rows() == first
    table = spark.read.parquet(str(tmp_path / "trips"))
    assert table.count() == table.select("camera_id", "trip_start", "time_stamp").distinct().count()
