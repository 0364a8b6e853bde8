"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (np.floating, float, np.integer, int)):
        return round(float(v), 6) + 0.0
    return v


def canonical(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False)]
    return sorted(rows, key=repr)


def duckdb_result(sql: str, root: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()
