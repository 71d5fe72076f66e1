"""Firmware jobs: download progress, job counters and the update decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.codes import firmware_of
from tripwise.functions.geo import has_fix
from tripwise.operators.trips import TRIP_KEY, kept_rows
from tripwise.sources import load

DOWNLOAD_KEY = ["camera_id", "job_id", "ota_start_time"]
NOTIFICATION_KEY = ["job_id", "camera_id", "event_time", "status", "document"]


def ota_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chunk: running bytes, percent of the download's size and elapsed h/m/s."""
    chunks = load(spark, base_dir, "ota_chunks").dropDuplicates()
    w = Window.partitionBy(*DOWNLOAD_KEY).orderBy("chunk_time")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.max("total_size").over(Window.partitionBy(*DOWNLOAD_KEY))
    downloaded = F.sum("chunk_bytes").over(running)
    elapsed = F.floor((F.unix_micros("chunk_time") - F.unix_micros("ota_start_time")) / 1_000_000)
    out = (chunks.withColumn("downloaded", downloaded).withColumn("_size", size)
           .withColumn("_elapsed", elapsed))
    percent = F.round(F.try_divide(F.col("downloaded").cast("double"), F.col("_size")) * 100.0, 2)
    return out.select(*DOWNLOAD_KEY, "chunk_time", F.col("downloaded").cast("bigint"),
                      percent.alias("percent"),
                      F.floor(F.col("_elapsed") / 3600).cast("int").alias("h"),
                      F.floor(F.pmod("_elapsed", F.lit(3600)) / 60).cast("int").alias("m"),
                      F.pmod("_elapsed", F.lit(60)).cast("int").alias("s"))


def _notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job events with normalised status, notifications re-sent under a new id once."""
    events = load(spark, base_dir, "job_events").withColumn("status", F.upper(F.trim("status")))
    return events.dropDuplicates(NOTIFICATION_KEY)


def job_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job: cameras that started, succeeded, were rejected, failed, or are still open."""
    events = _notifications(spark, base_dir)
    per_camera = events.groupBy("job_id", "camera_id").agg(
        F.bool_or(F.col("status") == "IN_PROGRESS").alias("started"),
        F.bool_or(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.bool_or(F.col("status") == "REJECTED").alias("rejected"),
        F.bool_or(F.col("status") == "FAILED").alias("failed"),
        F.max_by("status", F.struct("event_time", "event_id")).alias("_latest"))
    return per_camera.groupBy("job_id").agg(
        F.count_if("started").alias("started"), F.count_if("succeeded").alias("succeeded"),
        F.count_if("rejected").alias("rejected"), F.count_if("failed").alias("failed"),
        F.count_if(F.col("_latest").isin("QUEUED", "IN_PROGRESS")).alias("open"))


def url_parts(url: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(host, last path part, path part before it) of a URL."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1)
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    n = F.size(parts)
    return (F.when(host != "", host), F.when(n >= 1, F.element_at(parts, -1)),
            F.when(n >= 2, F.element_at(parts, -2)))


def _decisions(latest: DataFrame) -> DataFrame:
    """The update decision for each notification ``e`` (status, current_version, document) of a job execution."""
    doc = F.col("e.document")
    parses = F.json_object_keys(doc).isNotNull()
    new_version = F.when(parses, F.get_json_object(doc, "$.firmware.version").try_cast("double"))
    url = F.when(parses, F.get_json_object(doc, "$.firmware.url"))
    current = F.trim(F.col("e.current_version")).try_cast("double")
    bucket, file, url_job = url_parts(url)
    status = F.col("e.status")
    decision = (F.when(F.col("status") != "IN_PROGRESS", "not_in_progress")
                .when(F.col("new_version") > F.col("current"), "update")
                .when(F.col("new_version") == F.col("current"), "latest")
                .when(F.col("new_version") < F.col("current"), "older"))
    return (latest.select("job_id", "camera_id", status.alias("status"),
                          new_version.alias("new_version"), current.alias("current"),
                          bucket.alias("bucket"), file.alias("file"), url_job.alias("url_job"))
            .withColumn("decision", decision)
            .select("job_id", "camera_id", "status", "new_version", "current", "decision",
                    "bucket", "file", "url_job"))


def version_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job execution, from its latest event: update, latest, older or not in progress."""
    return _decisions(_latest_notification(_notifications(spark, base_dir)))


def _latest_notification(events: DataFrame) -> DataFrame:
    return events.groupBy("job_id", "camera_id").agg(
        F.max_by(F.struct("status", "current_version", "document"),
                 F.struct("event_time", "event_id")).alias("e"))


def firmware_rollout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and device: latest status, update decision and downloads; finds successes without a complete download.

    A download is complete once its chunks reach its largest stated size.
    Jobs without notifications have no status, those without chunks no downloads.
    """
    key = ["job_id", "camera_id"]
    events = load(spark, base_dir, "job_events").withColumn("status", F.upper(F.trim("status")))
    status = _latest_notification(events).select(*key, F.col("e.status").alias("status"))
    decision = _decisions(_latest_notification(events.where("status = 'IN_PROGRESS'"))).select(*key, "decision")
    each = load(spark, base_dir, "ota_chunks").dropDuplicates().groupBy(*DOWNLOAD_KEY).agg(
        F.coalesce(F.sum("chunk_bytes"), F.lit(0)).alias("bytes"), F.max("total_size").alias("size"),
        F.max("chunk_time").alias("last_chunk"))
    complete = F.col("bytes") >= F.col("size")
    share = F.when(F.col("size") > 0, F.col("bytes").cast("double") / F.col("size"))
    downloads = each.groupBy(*key).agg(
        F.count("*").alias("downloads"), F.count_if(complete).alias("complete"),
        F.round(F.max(share) * 100.0, 2).alias("best_percent"),
        F.min(F.when(complete, F.col("last_chunk"))).alias("finished_at"))
    # a union instead of outer joins keeps rows with a null in the key together
    found = (status.unionByName(decision, allowMissingColumns=True)
             .unionByName(downloads, allowMissingColumns=True))
    values = [F.max(c).alias(c) for c in ("status", "decision", "best_percent", "finished_at")]
    counts = [F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("downloads", "complete")]
    out = found.groupBy(*key).agg(*values, *counts)
    unproven = F.coalesce((F.col("status") == "SUCCEEDED") & (F.col("complete") == 0), F.lit(False))
    return out.select(*key, "status", "decision", "downloads", "complete", "best_percent", "finished_at",
                      unproven.alias("unproven"))


def firmware_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost fixes and trips without an end before and after each change of firmware, per pair of versions.

    A change joins the unbroken runs of a camera's trips on the old and on the
    new version.  Trips without a version are left out.  Telemetry is reduced
    to one row per trip first, so windows over a camera only see its trips.
    """
    trips = kept_rows(load(spark, base_dir, "telemetry")).groupBy(*TRIP_KEY).agg(
        firmware_of(F.min_by("version", "time_stamp")).alias("firmware"),
        F.count("*").alias("rows"), F.count_if(~has_fix()).alias("lost"),
        F.when(F.bool_or(F.col("event") == "end"), 0).otherwise(1).alias("open")).where("firmware != ''")

    in_time = Window.partitionBy("camera_id").orderBy("trip_start")
    changed = (F.lag("firmware").over(in_time) != F.col("firmware")).cast("int")
    trips = trips.withColumn("changed", F.coalesce(changed, F.lit(0))).withColumn("run", F.sum("changed").over(in_time))
    totals = ["trips", "rows", "lost", "open"]
    runs = trips.groupBy("camera_id", "run", "firmware").agg(F.count("*").alias("trips"), *[F.sum(c).alias(c) for c in totals[1:]])

    before = F.lag(F.struct("firmware", *totals)).over(Window.partitionBy("camera_id").orderBy("run"))
    updates = runs.withColumn("before", before).where("before is not null")
    share = lambda part, whole: F.sum(part) / F.sum(whole)
    # shares of one camera are compared as whole numbers: a / b < c / d where a * d < c * b
    now, then = F.col("lost") * F.col("before.rows"), F.col("before.lost") * F.col("rows")
    return updates.groupBy(F.col("before.firmware").alias("from_firmware"), F.col("firmware").alias("to_firmware")).agg(
        F.count("*").alias("updates"), F.count_distinct("camera_id").alias("cameras"),
        share("before.lost", "before.rows").alias("lost_before"), share("lost", "rows").alias("lost_after"),
        share("before.open", "before.trips").alias("open_before"), share("open", "trips").alias("open_after"),
        F.count_if(now < then).alias("better"), F.count_if(now > then).alias("worse"))
