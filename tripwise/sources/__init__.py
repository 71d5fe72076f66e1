"""Table sources: declared-schema parquet scans of the fleet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripwise.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir.rstrip("/"), f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark knows, is a folder."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    Parquet is columnar: later ``select``/``where`` calls are pruned and
    pushed into this scan by Catalyst, so callers just project what they use.
    Tables without a declared schema (the policy table, whose feature list
    is wide) are read with the file's own schema, which is not inference.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
