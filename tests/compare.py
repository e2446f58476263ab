"""Helpers to compare a Spark job's rows with the rows of DuckDB SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "device_lists", "alert_state", "monitor_log"]


class Result:
    """Rows and column names of a DuckDB query, as Python objects."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(records):
    return [tuple(_norm(x) for x in rec) for rec in records]


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if isinstance(x, (str, list, dict)) else (2, x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(_norm(x), _norm(y), tol) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal):
        a = float(a)
    if isinstance(b, decimal.Decimal):
        b = float(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
        return a == b
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: Result, tol: float = 1e-9, round_keys: int = 9):
    """Multiset equality of rows, floats compared with a relative tolerance."""
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    g = _rows(spark_df.collect())
    e = _rows(expected.rows)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs duckdb {len(e)}"

    def sort_key(row):
        return _key(tuple(round(x, round_keys) if isinstance(x, float) and not math.isnan(x) and not math.isinf(x) else x for x in row))

    g.sort(key=sort_key)
    e.sort(key=sort_key)
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, tol) for a, b in zip(rg, re_)), f"row differs:\n spark     {rg}\n duckdb    {re_}"
