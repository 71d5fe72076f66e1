"""Declared schemas of the fleet tables (no inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS, B, BIN = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                          T.TimestampType(), T.BooleanType(), T.BinaryType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TELEMETRY = _struct(
    ("camera_id", S), ("trip_start", TS), ("time_stamp", TS), ("received_at", TS),
    ("location", S), ("lat", D), ("lon", D), ("speed", D), ("front_speed", D),
    ("speed_limit", I), ("heading", D), ("distance", D), ("collision_distance", D),
    ("satellite", I), ("hdop", D), ("event", S), ("version", S),
    ("ax", S), ("ay", S), ("az", S), ("gx", S), ("gy", S), ("gz", S),
    ("bias", D), ("continuity", S), ("prewarn", S), ("reaction_c", S), ("situation_s", S),
    ("front_distance", D), ("front_reason", S), ("ttc", D), ("front_reduction_speed", D),
    ("mileage", D), ("collision_mileage", D),
)

DEVICES = _struct(
    ("camera_id", S), ("model", S), ("fleet", S), ("time_zone", S),
    ("installed_at", TS), ("install_firmware", S),
)

SENSOR_MESSAGES = _struct(("topic", S), ("received_at", TS), ("payload", S))

NMEA_LINES = _struct(("camera_id", S), ("received_at", TS), ("line", S))

JOB_EVENTS = _struct(
    ("event_id", L), ("job_id", S), ("camera_id", S), ("event_time", TS), ("status", S),
    ("current_version", S), ("document", S),
)

OTA_CHUNKS = _struct(
    ("camera_id", S), ("job_id", S), ("ota_start_time", TS), ("chunk_time", TS),
    ("firmware_version", S), ("firmware_filename", S), ("chunk_bytes", L), ("total_size", L),
)

PATIENTS = _struct(
    ("patient_id", L), ("copd", I), ("age", I), ("sex", S), ("smoking", S), ("pack_years", D),
    ("chest_xray", S), ("medication", S), ("fev1_fvc", D), ("bmi", D), ("visits_last_year", I),
)

NEWS_PAGES = _struct(
    ("page_id", L), ("url", S), ("fetched_at", TS), ("charset", S), ("content", BIN),
)

LEXICON = _struct(("term", S), ("kind", S), ("hospital", S), ("related_to", S))

POINT = T.StructType([T.StructField("lat", D, True), T.StructField("lon", D, True)])

ZONES = _struct(("zone", S), ("priority", I), ("ring", T.ArrayType(POINT, True)), ("radius_m", I))

ROAD_SEGMENTS = _struct(
    ("segment_id", L), ("road_name", S), ("lat1", D), ("lon1", D), ("lat2", D), ("lon2", D),
    ("speed_limit", I), ("elev1_m", D), ("elev2_m", D),
)

# Policy table: identifiers, the label, then 57 features whose kind is given
# by the name suffix ("_cat" categorical codes, "_bin" 0/1, else numeric).
POLICY_FEATURES = [
    "drv_01", "drv_02_cat", "drv_03", "drv_04_cat", "drv_05_cat", "drv_06_bin", "drv_07_bin",
    "drv_08_bin", "drv_09_bin", "drv_10_bin", "drv_11_bin", "drv_12_bin", "drv_13_bin",
    "drv_14", "drv_15", "drv_16_bin", "drv_17_bin", "drv_18_bin",
    "area_01", "area_02", "area_03",
    "veh_01_cat", "veh_02_cat", "veh_03_cat", "veh_04_cat", "veh_05_cat", "veh_06_cat",
    "veh_07_cat", "veh_08_cat", "veh_09_cat", "veh_10_cat", "veh_11_cat",
    "veh_12", "veh_13", "veh_14", "veh_15", "veh_16",
    "calc_01", "calc_02", "calc_03", "calc_04", "calc_05", "calc_06", "calc_07", "calc_08",
    "calc_09", "calc_10", "calc_11", "calc_12", "calc_13", "calc_14",
    "calc_15_bin", "calc_16_bin", "calc_17_bin", "calc_18_bin", "calc_19_bin", "calc_20_bin",
]

SENSOR_PAYLOAD_NUMBERS = ["gx", "gy", "gz", "ax", "ay", "az", "mx", "my", "mz",
                          "pressure", "temperature", "humidity"]

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY, "late_telemetry": TELEMETRY,
    "devices": DEVICES,
    "sensor_messages": SENSOR_MESSAGES, "gps_messages": SENSOR_MESSAGES,
    "nmea_lines": NMEA_LINES,
    "job_events": JOB_EVENTS,
    "ota_chunks": OTA_CHUNKS,
    "patients": PATIENTS,
    "news_pages": NEWS_PAGES, "article_pages": NEWS_PAGES,
    "lexicon": LEXICON,
    "zones": ZONES,
    "road_segments": ROAD_SEGMENTS,
}
