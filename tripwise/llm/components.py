"""Connected components of a large graph, without a vertex or component ever gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for each vertex of ``edges`` (a, b).

    Two star steps take turns: every vertex hands its larger neighbours, then
    its smaller ones, to the smallest vertex it knows, until each component is
    one star.  The number of rounds grows with the logarithm of the longest
    path.  Loops are allowed and give a vertex of its own.
    """
    own = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    own = staged(own, "edges")
    before = None
    while True:
        both = own.unionByName(own.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        stars = larger.unionByName(own.where("a = b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("to"))
        smaller = stars.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a > b")
        own = staged(smaller.unionByName(least.select("a", F.col("to").alias("b"))).distinct(), "edges")
        now = own.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return own.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(own.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
