"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(root: str):
    """A DuckDB connection with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.9e}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, ordered: bool = False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert got == want, f"\nspark:  {got[:10]}\nduckdb: {want[:10]}"
    else:
        g, w = Counter(got), Counter(want)
        assert g == w, f"\nonly spark:  {list((g - w).items())[:10]}\nonly duckdb: {list((w - g).items())[:10]}"
