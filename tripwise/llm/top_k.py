"""Exact search for the vectors with the largest inner products.

Queries and vectors are packed into blocks.  Every block of queries meets
every shard of vectors in one matrix product, of which only each query's best
rows leave the task.  The lists of a query are then merged in a tree, so that
no task sees more than a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import ship_by_value

ship_by_value(__name__)

QUERY_BLOCK = 1024
SHARD = 4096
#: Lists of one query that are merged at a time.
MERGED = 16

_BLOCK = "block long, ids binary, width int, vectors binary"


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Rows of about ``size`` vectors each, and their number.  Shorter vectors are filled up with zeros."""
    number = max(1, -(-vectors.count() // size))

    def build(key, table):
        values = table["vector"].combine_chunks()
        lengths = values.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max()))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
        return pa.table({"block": [key[0].as_py()], "ids": [table["id"].to_numpy().tobytes()], "width": pa.array([matrix.shape[1]], pa.int32()), "vectors": [matrix.tobytes()]})

    dealt = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(number)).alias("block"))
    return dealt.groupBy("block").applyInArrow(build, _BLOCK), number


def _unpacked(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}ids"], np.int64)
    return ids, np.frombuffer(row[f"{side}vectors"]).reshape(len(ids), row[f"{side}width"])


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, itself left out.

    Both tables have ``id`` (long, unique) and ``vector`` (array of finite
    doubles, no nulls); products are exact while sums of whole numbers stay
    below 2**53.  Ties go to the smaller id.  Returns query_id, rank from 1,
    id and score.  With fewer than ``k`` other vectors all are returned.
    """
    shards, n_shards = _blocks(vectors, SHARD)
    asked, n_asked = _blocks(queries, QUERY_BLOCK)
    asked = asked.select("block", *[F.col(c).alias(f"q_{c}") for c in ("ids", "width", "vectors")])
    met = shards.withColumnRenamed("block", "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_asked - 1).cast("long"))))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                (ids, matrix), (query, wanted) = _unpacked(row, ""), _unpacked(row, "q_")
                width = min(matrix.shape[1], wanted.shape[1])
                scores = wanted[:, :width] @ matrix[:, :width].T
                scores[query[:, None] == ids] = -np.inf
                least = np.partition(scores, -k, 1)[:, -k] if len(ids) > k else np.full(len(query), np.finfo(float).min)
                at, of = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                order = np.lexsort((ids[of], -scores[at, of], at))
                at, of = at[order], of[order]
                kept = np.arange(len(at)) - np.searchsorted(at, at) < k
                at, of = at[kept], of[kept]
                yield pa.RecordBatch.from_arrays([pa.array(query[at]), pa.array(np.full(len(at), row["shard"])), pa.array(ids[of]), pa.array(scores[at, of])], ["query_id", "shard", "id", "score"])

    found = met.join(asked, "block").repartition("shard", "block").mapInArrow(best, "query_id long, shard long, id long, score double")
    order = [F.desc("score"), F.asc("id")]
    while n_shards > MERGED:
        n_shards = -(-n_shards // MERGED)
        found = found.withColumn("shard", F.floor(F.col("shard") / MERGED))
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order))).where(F.col("rank") <= k).drop("rank")
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
