"""Compare a Spark result with the same query's reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("raw_transactions", "order_ledger", "filter_requests", "dashboard_requests")


def duckdb_result(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, sql: str, root: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the DuckDB result, as readable lines."""
    cols, expected = duckdb_result(sql, root)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} duckdb={cols}")
    got = normalized_rows([tuple(r) for r in spark_df.collect()])
    want = normalized_rows(expected)
    if len(got) != len(want):
        problems.append(f"row count: spark={len(got)} duckdb={len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set]
    extra = [r for r in got if r not in want_set]
    for r in missing[:limit]:
        problems.append(f"only in duckdb: {r}")
    for r in extra[:limit]:
        problems.append(f"only in spark: {r}")
    return problems
