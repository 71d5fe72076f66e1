"""Generic table operators: wide-to-long, repeatable hash split and sampling,
and an exact distributed running sum.

None of them collects rows to the driver or funnels all rows through one
task: ordering work is split by value ranges and only per-range totals
(bounded by the number of ranges) are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 4096


def long_form(df: DataFrame, ids: list[str], columns: list[str], value_type: str = "double",
              name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (``name``, ``value``) rows, one per id and column."""
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)


def unit_hash(key: str, seed: int) -> Column:
    """A number in [0, 1) from a 64-bit hash of ``key`` and ``seed``.

    It depends only on the key's value, never on partitioning or row order.
    """
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000_007)) / 1_000_000_007.0


def hash_split(df: DataFrame, key: str, test_share: float, seed: int, col: str = "part") -> DataFrame:
    """Add ``part`` = "test" for a repeatable ``test_share`` of keys, else "train"."""
    return df.withColumn(col, F.when(unit_hash(key, seed) < test_share, "test").otherwise("train"))


def smallest_by_hash(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Exactly ``k`` rows of ``df``: those with the smallest (hash(key, seed), key).

    Rows are grouped into ``HASH_BUCKETS`` ranges of the hash; the bucket
    counts (one number per bucket) locate the range where the k-th row
    falls.  Rows in lower ranges are all taken; only the rows of that one
    range are ranked.  So the result is exact without sorting the table.
    """
    if k <= 0:
        return df.limit(0)
    h = F.xxhash64(F.col(key), F.lit(seed))
    bucket = F.floor((h.cast("double") + 9.223372036854776e18) / 1.8446744073709552e19 * HASH_BUCKETS)
    tagged = df.withColumn("_h", h).withColumn("_b", F.least(bucket.cast("int"), F.lit(HASH_BUCKETS - 1)))
    counts = sorted(tagged.groupBy("_b").count().collect())
    taken, edge, need = 0, None, 0
    for b, n in counts:
        if taken + n >= k:
            edge, need = b, k - taken
            break
        taken += n
    if edge is None:
        return df
    below = tagged.where(F.col("_b") < edge)
    ranked = (tagged.where(F.col("_b") == edge)
              .withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)))
              .where(F.col("_r") <= need).drop("_r"))
    return below.unionByName(ranked).drop("_h", "_b")


def running_totals(df: DataFrame, order: str, columns: list[str], descending: bool = True,
                   ranges: int = 64) -> DataFrame:
    """Exact running sums ``cum_<c>`` of ``columns`` along a numeric ``order`` (unique values).

    The order values are cut into about ``ranges`` value ranges at
    approximate quantiles (a few numbers on the driver).  Each range gets the
    totals of all earlier ranges as an offset (a table with one row per
    range), and the running sum inside a range is a window over that range
    alone, so no single task sees all rows.
    """
    key = -F.col(order) if descending else F.col(order)
    keyed = df.withColumn("_k", key)
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(keyed.approxQuantile("_k", probs, 0.001))) if ranges > 1 else []
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    ranged = keyed.withColumn("_r", F.size(F.filter(cut_array, lambda c: c < F.col("_k"))))
    totals = ranged.groupBy("_r").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_r", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                    for c in columns])
    inside = Window.partitionBy("_r").orderBy("_k").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    out = ranged.join(F.broadcast(offsets), on="_r")
    for c in columns:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop("_r", "_k", *[f"_o_{c}" for c in columns])


def exact_percentile(df: DataFrame, column: str, share: float, buckets: int = 4096) -> float | None:
    """The value below which ``share`` of the non-null values of ``column`` lie, interpolated between neighbours.

    Values are counted in equal ranges, then in ranges of the one that holds
    the wanted rank, until that range is a single value.  Each pass brings a
    count per range to the driver; values themselves are never gathered.
    ``df`` is read about four times, so it should be cheap to read.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where("x is not null")
    n, low, high = values.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if not n:
        return None
    place = (n - 1) * share
    rank = int(place)
    while low < high:
        ranges = values.where(F.col("x").between(low, high)).groupBy(F.width_bucket("x", F.lit(low), F.lit(high), buckets).alias("range"))
        for _, held, low, high in sorted(ranges.agg(F.count("*"), F.min("x"), F.max("x")).collect()):
            if rank < held:
                break
            rank -= held
    if place == int(place):
        return low
    upto, following = values.agg(F.count_if(F.col("x") <= low), F.min(F.when(F.col("x") > low, F.col("x")))).first()
    following = low if upto > int(place) + 1 else following
    return (int(place) + 1 - place) * low + (place - int(place)) * following


def right_sized(df: DataFrame, n_rows: int, row_bytes: int, target_bytes: int = 64 << 20) -> DataFrame:
    """``df`` in about ``n_rows * row_bytes / target_bytes`` partitions.

    For tables that iterative learners scan once per iteration: every
    iteration is a job over all partitions, so partitions are sized by the
    data (many at scale, one for a small table) rather than by the shuffle
    setting.
    """
    parts = max(1, -(-n_rows * row_bytes // target_bytes))
    return df.repartition(int(parts))
