"""CSV exports come back value for value, whatever the order of their columns."""

import datetime as dt
import math

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType, TimestampType

from tripwise.sources.exports import CSV_FORM, read_exports

SCHEMA = StructType().add("name", StringType()).add("at", TimestampType()).add("x", DoubleType()).add("n", IntegerType())
TEXTS = [None, "", " ", " a ", 'say "hi", now', '"', "a\nb", "a\r\nb\r", "\\", '\\"', "a\\,b", "\\N", "null", "NaN", "#note", "한글,é😀", "\t", "name", "-", "'"]
NUMBERS = [None, 0.1, -0.0, 1e-300, 123456789.123456789, float("inf"), 5e-324, 1 / 3]


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def table(spark):
    rows = [(t, dt.datetime(2019, 1 + k % 12, 3, 4, 5, 6, 7 * k), NUMBERS[k % len(NUMBERS)], None if k % 3 else k) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


def test_values_come_back(spark, table, tmp_path):
    for k, columns in enumerate((SCHEMA.names, SCHEMA.names[::-1])):
        table.select(*columns).repartition(3).write.options(**CSV_FORM).csv(f"{tmp_path}/part{k}")
    found = read_exports(spark, f"file://{tmp_path}", SCHEMA)
    assert found.columns == SCHEMA.names
    assert _rows(found) == _rows(table.union(table))
    assert any(r["x"] == 0 and math.copysign(1, r["x"]) < 0 for r in found.where("x = 0").collect())


def test_missing_and_unknown_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffn,more,name\n1,x,\n2,,\"\"\n")
    (tmp_path / "b.csv").write_text("\"name\",\"x\"\nb,0.5\n")
    (tmp_path / "empty.csv").write_text("")
    assert _rows(read_exports(spark, str(tmp_path), SCHEMA).select("name", "x", "n")) == _rows(
        spark.createDataFrame([(None, None, 1), ("", None, 2), ("b", 0.5, None)], "name string, x double, n int"))


def test_wrong_values_stop_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,name\nseven,a\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_exports(spark, str(tmp_path), SCHEMA).collect()


def test_nothing_to_read(spark, tmp_path):
    assert read_exports(spark, str(tmp_path), SCHEMA).count() == 0
