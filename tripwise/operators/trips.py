"""Trip-level building blocks over the telemetry table.

A trip is ``(camera_id, trip_start)``; its rows are ordered by
``time_stamp``.  Raw telemetry repeats rows (exact copies, and re-sent keys
with other values); :func:`kept_rows` keeps one row per key, the latest
received.  It does so with a window over the trip, so the one shuffle by trip
and the sort by time that it needs are reused by every later window or
per-trip aggregate in the same plan (no second exchange, no second sort).
A trip lasts hours at most, so a trip partition is bounded by its duration,
not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripwise.functions.codes import seconds_between
from tripwise.functions.geo import has_fix

TRIP_KEY = ["camera_id", "trip_start"]
ROW_KEY = ["camera_id", "trip_start", "time_stamp"]


def trip_window() -> WindowSpec:
    """Rows of one trip in time order."""
    return Window.partitionBy(*TRIP_KEY).orderBy("time_stamp")


def trip_running() -> WindowSpec:
    """Running frame (first row .. current row) of one trip."""
    return trip_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def kept_rows(telemetry: DataFrame) -> DataFrame:
    """One row per (camera_id, trip_start, time_stamp): the latest received.

    Exact repeats collapse (they tie on received_at; any copy is kept).
    Rows with a null key column are not trip rows and are left out (see
    :func:`quarantined_rows`).
    """
    order = Window.partitionBy(*TRIP_KEY).orderBy(F.col("time_stamp"), F.col("received_at").desc())
    keyed = telemetry.where(F.col("camera_id").isNotNull() & F.col("trip_start").isNotNull()
                            & F.col("time_stamp").isNotNull())
    prev = F.lag("time_stamp").over(order)
    return (keyed.withColumn("_prev_ts", prev)
            .where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("time_stamp")))
            .drop("_prev_ts"))


def spread_by_trip(telemetry: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by trip into a fixed number of partitions.

    Meant for jobs whose per-trip work is CPU-bound Python on few bytes:
    adaptive execution sizes shuffle partitions by bytes and would merge
    such a stage into very few tasks.  Placed before :func:`kept_rows`,
    this exchange also serves the de-duplicating window and the grouped
    map, so the plan keeps a single shuffle.  The default count is the
    session's ``spark.sql.shuffle.partitions``.
    """
    spark = telemetry.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return telemetry.repartition(max(1, n), *TRIP_KEY)


def quarantined_rows(telemetry: DataFrame) -> DataFrame:
    """Rows that cannot belong to a trip (a key column is null)."""
    return telemetry.where(F.col("camera_id").isNull() | F.col("trip_start").isNull()
                           | F.col("time_stamp").isNull())


def with_fix(df: DataFrame, name: str = "has_fix") -> DataFrame:
    return df.withColumn(name, has_fix())


def step_seconds(ts: str = "time_stamp") -> Column:
    """Seconds since the previous row of the trip (null on the first row)."""
    return seconds_between(F.col(ts), F.lag(ts).over(trip_window()))


def next_step_seconds(ts: str = "time_stamp") -> Column:
    """Seconds to the next row of the trip (0 on the last row)."""
    return F.coalesce(seconds_between(F.lead(ts).over(trip_window()), F.col(ts)), F.lit(0.0))


def row_number_in_trip() -> Column:
    """1-based position of a row in its trip."""
    return F.row_number().over(trip_window())


def lost_fix_runs(rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows without a fix (gaps and islands).

    ``rows`` are kept rows with ``has_fix``.  The island id is the row
    number minus the number of lost rows so far: constant along a run.
    One row per run with first/last row number and time and its length.
    """
    w = trip_window()
    numbered = (rows.select(*ROW_KEY, "has_fix")
                .withColumn("_rn", F.row_number().over(w))
                .withColumn("_lost_rn", F.sum(F.when(~F.col("has_fix"), 1).otherwise(0)).over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    lost = numbered.where(~F.col("has_fix")).withColumn("_island", F.col("_rn") - F.col("_lost_rn"))
    return (lost.groupBy(*TRIP_KEY, "_island")
            .agg(F.min("_rn").cast("int").alias("first_row"),
                 F.max("_rn").cast("int").alias("last_row"),
                 F.min("time_stamp").alias("first_time"),
                 F.max("time_stamp").alias("last_time"),
                 F.count(F.lit(1)).cast("int").alias("n_rows"))
            .drop("_island"))
