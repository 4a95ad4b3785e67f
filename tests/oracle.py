"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "raw_blocks",
    "raw_receipts",
    "raw_logs",
    "abi_responses",
    "call_results",
    "chain_blocks",
    "chain_txs",
    "chain_logs",
    "tx_rejections",
    "contract_versions",
    "saved_progress",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("v", v)


def _rounded(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and isinstance(v[1], float):
        return ("f", float(f"{v[1]:.6g}"))
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def _key(row):
    return tuple(repr(_rounded(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[0] == "f" and b[0] in ("f", "v"):
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        x, y = float(x), float(y)
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "v" and b[0] == "f":
            return _close(b, a)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    assert names == columns, f"columns {names} != {columns}"
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    got = rows_of(df)
    want = sql_rows(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
    return len(got)


def assert_frames_same(got_df, want_df) -> int:
    """Two DataFrames hold the same rows (as multisets), doubles compared closely."""
    got = sorted(rows_of(got_df), key=_key)
    want = sorted(rows_of(want_df.select(*got_df.columns)), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
    return len(got)
