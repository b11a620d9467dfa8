"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("activities", "activity_pages", "sync_runs", "staged_activities", "athletes")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date)):
        return ("v", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "num":
            out.append((1, round(v, 3) if not math.isnan(v) else 0))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    """Multiset equality of two row lists (order too when `ordered`)."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} vs {len(b)}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
