"""Comparing Spark results with DuckDB statements over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("customer_master", "txn_log", "customer_updates", "fx_rates")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, tol, money_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        d = abs(float(a) - float(b))
        return d <= tol * max(1.0, abs(float(b))) or d <= money_tol
    return a == b


def compare(df, root: str, sql: str, key: list[str] | None = None, tol: float = 1e-6,
            money_cols: tuple[str, ...] = (), max_money_diffs: int = 0):
    """Asserts equal columns and rows; floats within ``tol``; ``money_cols`` may differ by one
    cent on at most ``max_money_diffs`` rows (half-cent ties)."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((v is None, str(v)) for v in (r[i] for i in idx))

    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    money_idx = {cols.index(c) for c in money_cols if c in cols}
    money_diffs = 0
    for g, e in zip(got, expected):
        for i, (a, b) in enumerate(zip(g, e)):
            if _close(a, b, tol, 0.0):
                continue
            if i in money_idx and _close(a, b, 0.0, 0.0100001):
                money_diffs += 1
                continue
            raise AssertionError(f"column {cols[i]}: {a!r} != {b!r} in row {g} vs {e}")
    assert money_diffs <= max_money_diffs, f"{money_diffs} one-cent differences"
    return len(got)
