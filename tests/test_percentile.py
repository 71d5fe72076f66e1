"""The exact percentile equals Spark's own on tied, skewed and tiny tables."""

import random

import pytest
from pyspark.sql import functions as F

from tripwise.operators.tables import exact_percentile


@pytest.mark.parametrize("buckets", [2, 5, 4096])
def test_equals_the_gathered_percentile(spark, buckets):
    rng = random.Random(2)
    tables = {
        "tied": [float(rng.randrange(4)) for _ in range(101)], "skewed": [10.0 ** rng.uniform(-12, 12) for _ in range(200)],
        "one": [3.5], "two": [1.0, 2.0], "close": [1.0, 1.0 + 2**-52, 1.0 + 2**-51, 7.0], "nulls": [None, 4.0, None, -1.0],
    }
    for name, values in tables.items():
        df = spark.createDataFrame([(v,) for v in values], "v double").coalesce(2).persist()
        shares = (0.25, 0.5, 1.0) if buckets == 5 else (0.25,)
        expected = df.agg(*[F.percentile("v", s) for s in shares]).first()
        assert [exact_percentile(df, "v", s, buckets) for s in shares] == list(expected), name
        df.unpersist()


def test_without_values(spark):
    assert exact_percentile(spark.createDataFrame([(None,)], "v double"), "v", 0.5) is None
