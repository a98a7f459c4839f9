"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import datetime as dt

import duckdb
import pandas as pd

FEEDS = ("card_txns", "card_txns_test", "fraud_reports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row: tuple) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of_spark(df, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, tol: float = 1e-7) -> None:
    """Same multiset of rows; doubles equal within ``tol`` (relative or absolute)."""
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"row differs:\n spark {g}\n duck  {w}"
