"""Row comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "stay_lines stations readings txns socket_lines log_messages offset_commits cells "
    "keyed_base keyed_changes person_json kv_pairs fraud_reports customer supplier nation"
).split()


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, tz):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        # PySpark hands TIMESTAMP values back as naive local (process) time.
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, tz), _norm(x, tz)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, tz) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, tz) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    tz = None
    return sorted((tuple(_norm(v, tz) for v in r) for r in df.collect()), key=_key)


def duck_rows(base: str, sql: str) -> list[tuple]:
    con = duck(base)
    try:
        rows = con.execute(sql).fetchall()
    finally:
        con.close()
    utc = dt.timezone.utc
    return sorted((tuple(_norm(v, utc) for v in r) for r in rows), key=_key)


def assert_same_rows(df, base: str, sql: str) -> int:
    got = spark_rows(df)
    want = duck_rows(base, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} expected; "
            f"unexpected {extra}; missing {missing}"
        )
    return len(got)
