"""CSV exports with a declared schema, united by the names in their header lines.

Values come back as they were written: quoted text keeps its commas, line
breaks and outer white space, an empty field is null, and a quoted empty field
is empty text.  Quotes inside quoted text are doubled.  Because text may hold
line breaks, one task reads a whole file, so large exports should come in
several files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripwise.functions.codes import utc_date

#: The form of the files, for reading and writing.
CSV_FORM = {
    "header": True, "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: Readings that a driving table keeps of an export.
DRIVING_COLUMNS = ["camera_id", "trip_start", "time_stamp", "location", "lat", "lon", "speed", "heading", "distance",
                   "collision_distance", "satellite", "hdop", "version"]


def _files(spark: SparkSession, folder: str) -> list:
    """All data files below ``folder``, on any file system that Spark knows."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(top, True)
    out = []
    while found.hasNext():
        path = found.next().getPath()
        if path.getName()[0] not in "._":
            out.append(path)
    return out


def _header(spark: SparkSession, path) -> tuple[str, ...]:
    """The column names in the first line of a file; none in an empty one."""
    java = spark.sparkContext._jvm.java.io
    file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        line = java.BufferedReader(java.InputStreamReader(file, "UTF-8")).readLine()
    finally:
        file.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()


def read_exports(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows of the CSV files below ``folder`` with the columns of ``schema``.

    Columns may stand in another order in each file.  One that a file lacks is
    null there, and unknown ones are left out.  A row that doesn't fit its file's
    columns, or a value that doesn't fit its type, stops the job.  Only the
    first line of each file is read on the driver.
    """
    files = _files(spark, folder)
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: _header(spark, path), files))
    alike = defaultdict(list)
    for path, names in zip(files, headers):
        alike[names].append(path.toString())
    alike.pop((), None)
    out = spark.createDataFrame([], schema)
    known = {field.name: field for field in schema}
    for names, paths in alike.items():
        columns = StructType([known.get(name) or StructField(f"_unknown_{k}", StringType()) for k, name in enumerate(names)])
        # an empty field becomes this mark, so that it isn't taken for empty text
        part = spark.read.schema(columns).options(**CSV_FORM, mode="FAILFAST", nullValue=uuid4().hex).csv(paths)
        out = out.unionByName(part.select([name for name in names if name in known]), allowMissingColumns=True)
    return out


def driving_months(exports: DataFrame) -> DataFrame:
    """The readings of ``exports`` with the first day of the UTC ``month`` in which their trip began."""
    return exports.select(F.trunc(utc_date("trip_start"), "month").alias("month"), *DRIVING_COLUMNS)
