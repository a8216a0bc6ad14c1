"""Comparison helpers: run equivalent SQL on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["delivery_records", "analysis_records", "zones", "zone_aliases"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(int(x) if isinstance(x, (np.integer,)) else x for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.isoformat()
    if isinstance(v, (datetime.datetime, datetime.date)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_canon(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both hold the same multiset of rows (floats within ``rel``)."""
    if list(actual.columns) != list(expected.columns):
        return f"columns {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a, b = rows_of(actual), rows_of(expected)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row {i}: {ra} != {rb}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                    return f"row {i}: {ra} != {rb}"
            elif x != y:
                return f"row {i}: {ra} != {rb}"
    return None
