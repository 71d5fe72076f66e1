"""Text fields of the telemetry rows: IMU sample lists, firmware, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_sample(text) -> Column:
    """First number of an IMU text list or tuple such as ``"[0.12, 0.10]"``.

    Null for null, empty (``"[]"``) or unparsable text.
    """
    stripped = F.regexp_replace(_c(text), r"[\[\]()]", "")
    return F.trim(F.element_at(F.split(stripped, ","), 1)).try_cast("double")


def firmware_of(version="version") -> Column:
    """Firmware text of a version string ``"v: 3.14.8;,camXT3S"`` -> ``"3.14.8"``.

    The text between the leading ``"v: "`` and the first ``";"``, trimmed;
    null when the version does not have that form.
    """
    extracted = F.regexp_extract(_c(version), r"^v: ([^;]*);", 1)
    return F.when(_c(version).rlike(r"^v: [^;]*;"), F.trim(extracted))


def code_in(col, values) -> Column:
    """Trimmed text of a code column is one of ``values`` (mixed spellings)."""
    return F.trim(_c(col).cast("string")).isin(list(values))


TRUE_CODES = ("1", "True")
FALSE_CODES = ("0", "False")


def seconds_between(later, earlier) -> Column:
    """Seconds (double, microsecond precision) from ``earlier`` to ``later``."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1e6


def utc_second_of_day(ts) -> Column:
    """Whole seconds since midnight UTC, independent of the session time zone."""
    return F.pmod(F.unix_seconds(_c(ts)), F.lit(86400))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
