"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["ride_history", "ride_current", "ride_csv_lines", "zone_shapes", "ride_tariff", "ride_returns", "weather_observations"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    cols, expected = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10.0 ** (-digits)), (a, b)
            else:
                assert x == y, (a, b)
