"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "game_payments",
    "game_paid_users",
    "web_events",
    "counter_samples",
    "perf_log_lines",
    "etl_fields",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(df, sql: str, data_dir: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    cols, expected = duckdb_rows(sql, data_dir)
    columns = columns or df.columns
    assert [c.lower() for c in cols[: len(columns)]] == [c.lower() for c in columns] or set(
        columns
    ) <= set(cols), (cols, columns)
    index = [cols.index(c) for c in columns]
    want = Counter(tuple(_norm(r[i]) for i in index) for r in expected)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows(df, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(want.values())
