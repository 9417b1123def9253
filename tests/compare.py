"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("borrowers", "facilities", "payment_history", "feed_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _coarse(x):
    return f"{x:.5g}" if isinstance(x, float) else repr(x)


def key(row):
    return tuple((x is None, _coarse(x)) for x in row)


def close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b) for a, b in zip(x, y))
    return x == y


def normalized(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=key)


def assert_same_rows(actual, expected, label=""):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert close(x, y), f"{label}: row {i} differs:\n  got      {x}\n  expected {y}"
