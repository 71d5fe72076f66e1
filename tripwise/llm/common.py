"""What the operators of this package share: staged tables and per-worker state."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import scratch_path, ship_by_value

ship_by_value(__name__)

#: Where the tables of ``staged`` lie.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Most rows of the filter that ``parted`` sends to the executors; each has 64 bits.
FILTER_ROWS = 1 << 20


def staged(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    Later steps then read the table instead of repeating the work, also after
    an executor is lost.  The folder belongs to this run.  It stays until
    ``discard`` or the owner of the checkpoint folder removes it, since results
    are read lazily.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete ``tables`` that ``staged`` wrote, once all that was made from them is written itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    # Spark removes the shuffle files of a finished step when its plan is collected as garbage
    context._jvm.System.gc()


def parted(documents: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``documents`` that may have a row in ``found`` with the same doc_id, and those that have none.

    A join needs to shuffle the texts of the first part only.  The ids in
    ``found`` are marked by their hashes in a filter of bounded size; a
    document with the hash of another's id is in the first part, too.
    """
    bits = F.xxhash64("doc_id")
    row, bit = F.pmod(bits, F.lit(FILTER_ROWS)).alias("_row"), F.pmod(F.call_function("shiftright", bits, F.lit(32)), F.lit(64)).cast("int")
    marks = found.select(row, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy("_row").agg(F.bit_or("_bit").alias("_bits"))
    looked_up = documents.withColumn("_row", row).join(F.broadcast(marks), "_row", "left")
    marked = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), bit) == 1
    return looked_up.where(marked).select(*documents.columns), looked_up.where(~marked).select(*documents.columns)


def with_found(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The left join of ``documents`` with ``found`` by doc_id, for a ``found`` that has few of them."""
    some, others = parted(documents, found)
    return some.join(found, "doc_id", "left").unionByName(others, allowMissingColumns=True)


def once_per_worker(key: Any, make: Callable[[], Any]) -> Any:
    """The object that ``make`` gave first in this Python worker; workers serve many tasks."""
    kept = sys.modules.setdefault("_tripwise_worker", types.ModuleType("_tripwise_worker")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]
