"""Row-multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "samples", "series_catalog", "upload_lines", "profile_points", "fluctuation_points",
    "loglog_points", "analysis_requests", "events", "orders",
)
# Both sides are rounded to 6 places, so values a hair apart may differ by one unit in the last place.
TOLERANCE = 2e-6


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row) -> str:
    def k(v):
        if isinstance(v, float):
            if math.isnan(v):
                return "nan"
            return f"{round(v, 4):.4f}"
        if isinstance(v, tuple):
            return "(" + ",".join(k(x) for x in v) + ")"
        return repr(v)

    return k(row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= TOLERANCE * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def compare(spark_rows, sql_rows) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((_norm(tuple(r)) for r in sql_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems
