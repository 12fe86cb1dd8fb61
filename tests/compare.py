"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("watchlist", "load_runs", "quote_responses", "quote_feed", "stock_history")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if pd.isna(v):
            return None
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if abs(f) < 1e-12:
            return 0.0
        return f
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(table, columns) -> Counter:
    data = [table.column(c).to_pylist() for c in columns]
    out = Counter()
    for rec in zip(*data):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), rows_of(df.toArrow(), df.columns)


def duck_rows(folder: str, query: str, columns) -> Counter:
    table = duck(folder).sql(query).to_arrow_table()
    assert list(columns) == table.column_names, f"columns {list(columns)} are not those of the SQL, {table.column_names}"
    return rows_of(table, columns)


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.5g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same(got: Counter, want: Counter) -> bool:
    if got == want:
        return True
    a = sorted(got.elements(), key=_coarse)
    b = sorted(want.elements(), key=_coarse)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same(df, folder: str, query: str) -> int:
    cols, got = spark_rows(df)
    want = duck_rows(folder, query, cols)
    if not _same(got, want):
        extra = list((got - want).items())[:5]
        lost = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {lost}"
        )
    return sum(got.values())
