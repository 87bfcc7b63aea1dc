"""Row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["flow_records", "detection_log", "detector_settings", "packet_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row: tuple) -> str:
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for a, b in zip(left, right):
        if not _close(a, b):
            return False, f"first difference:\n  spark {a}\n  sql   {b}"
    return True, ""
