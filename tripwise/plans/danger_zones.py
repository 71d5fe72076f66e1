"""Zones around places where several trips were unsafe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.geo import has_fix
from tripwise.functions.scores import guard_score
from tripwise.operators.regions import touching_regions
from tripwise.operators.trips import ROW_KEY, TRIP_KEY, kept_rows
from tripwise.plans.scores import with_unsafe_label
from tripwise.session import scratch_path
from tripwise.sources import load

#: Cells for each degree; a cell reaches half a step to each side of its centre.
CELLS_PER_DEGREE = 1000


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def zone_rings(report: DataFrame) -> DataFrame:
    """The rectangles of ``danger_zones`` as rows of the ``zones`` table, those with more unsafe trips first."""
    corner = lambda lat, lon: F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    ring = F.array(corner("south", "west"), corner("north", "west"), corner("north", "east"), corner("south", "east"))
    name = F.format_string("danger %.4f %.4f %.4f %.4f", "south", "west", "north", "east")
    # a smaller number wins where zones overlap
    priority = -F.least("trips", F.lit(2**31 - 1))
    return report.select(name.alias("zone"), priority.cast("int").alias("priority"), ring.alias("ring"), F.lit(None).cast("int").alias("radius_m"))


def danger_zones(spark: SparkSession, base_dir: str, min_trips: int = 2, min_share: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Rectangles around touching cells in which rows of at least ``min_trips`` trips, and ``min_share`` of all rows, are unsafe.

    Only rows with a guard score and a fix count.  ``out_dir`` receives the
    zones as the table ``zones``, so it can serve zone alerts as it is.
    Without a dangerous cell both are empty.
    """
    out_dir = out_dir or scratch_path(spark, "danger-zones")
    rows = kept_rows(load(spark, base_dir, "telemetry"))
    rows = with_unsafe_label(rows.select(*ROW_KEY, "lat", "lon", guard_score().alias("guard_score"))).where(has_fix())
    cell = lambda degrees: F.round(F.bround(degrees, 3) * CELLS_PER_DEGREE).cast("long")
    by_trip = rows.groupBy(cell("lat").alias("y"), cell("lon").alias("x"), *TRIP_KEY).agg(F.count("*").alias("rows"), F.count_if("unsafe").alias("unsafe_rows"))
    by_trip = _written(by_trip, f"{out_dir}/cells-by-trip")

    cells = by_trip.groupBy("x", "y").agg(F.sum("rows").alias("rows"), F.sum("unsafe_rows").alias("unsafe_rows"), F.count_if(F.col("unsafe_rows") > 0).alias("trips"))
    dangerous = cells.where((F.col("trips") >= min_trips) & (F.col("unsafe_rows") >= min_share * F.col("rows"))).drop("trips")
    regions = touching_regions(dangerous.select("x", "y"))

    edge = lambda centre, side: ((10 * centre + side) / (10.0 * CELLS_PER_DEGREE))
    zones = dangerous.join(regions, ["x", "y"]).groupBy("region").agg(
        edge(F.min("y"), -5).alias("south"), edge(F.min("x"), -5).alias("west"), edge(F.max("y"), 5).alias("north"), edge(F.max("x"), 5).alias("east"),
        F.count("*").alias("cells"), F.sum("rows").alias("rows"), F.sum("unsafe_rows").alias("unsafe_rows"))
    trips = by_trip.where("unsafe_rows > 0").join(regions, ["x", "y"]).groupBy("region").agg(F.count_distinct(*TRIP_KEY).alias("trips"))
    report = _written(zones.join(trips, "region").drop("region"), f"{out_dir}/report")
    zone_rings(report).write.mode("overwrite").parquet(f"{out_dir}/zones.parquet")
    return report
