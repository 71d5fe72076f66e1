"""Compare a Spark result with a SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    """Plain Python values: naive UTC datetimes, tuples for arrays and structs, NaN as None."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _coarse(value):
    """Sort key that is stable under last-digit float differences."""
    if isinstance(value, float):
        return (1, round(value, 3))
    if isinstance(value, tuple):
        return (2, tuple(_coarse(v) for v in value))
    return (0, repr(value)) if value is not None else (-1, "")


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same(df, con, sql: str, max_show: int = 3) -> None:
    """Same columns, and the same multiset of rows up to float rounding."""
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    got_sorted = sorted(got, key=_coarse)
    exp_sorted = sorted(expected, key=_coarse)
    bad = [(g, e) for g, e in zip(got_sorted, exp_sorted) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_show]}"
