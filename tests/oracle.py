"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(v, tol_digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, tol_digits):.{tol_digits}f}")
    if isinstance(v, decimal.Decimal):
        return (1, f"{float(v):.6f}")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, int):
        return (1, str(v))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x, tol_digits) for x in v]))
    return (1, str(v))


def rows_of_spark(df, tol_digits=6):
    return [tuple(_norm(v, tol_digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, tol_digits=6):
    return [tuple(_norm(v, tol_digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False, tol_digits=6):
    got = rows_of_spark(df, tol_digits)
    want = rows_of_duck(con, sql, tol_digits)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
