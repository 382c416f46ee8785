"""Order-free comparison of query results with expected rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pandas as pd

TABLES = ["peak_series", "peak_obs", "peak_lines", "forecast_requests", "forecast_archive", "holiday_calendar", "orders"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if pd.isna(ts):
            return None
        return ts.strftime("%Y-%m-%d") if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return str(v)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]


def differences(got: pd.DataFrame, expected: pd.DataFrame, limit: int = 6) -> list:
    """Rows only in one side (as multisets), at most ``limit`` of each."""
    g, e = Counter(rows(got)), Counter(rows(expected))
    return [("extra", r) for r in list((g - e).elements())[:limit]] + [
        ("missing", r) for r in list((e - g).elements())[:limit]
    ]


def duck(root: str):
    """A DuckDB connection with the tables of ``root`` as views."""
    import os

    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
