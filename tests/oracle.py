"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "order_data", "md_sell_out", "mtts_order", "stf_order", "product_master", "divisions",
    "order_lines", "material_master", "prod_ledger", "report_cells", "sun_pages", "place_pages",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    # floats sort coarsely (3 places) after the exact columns, so tiny float noise does not reorder rows
    exact = tuple((x is None, str(type(x)), x if x is not None else 0) for x in row if not isinstance(x, float))
    coarse = tuple(round(x, 3) for x in row if isinstance(x, float))
    return exact, coarse


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)


def diff(spark_df, expected: pd.DataFrame, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 places), else a short description."""
    got = spark_rows(spark_df)
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return f"SQL result lacks columns {missing}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return None
    pairs = [(x, y) for x, y in zip(a, b) if not _same(x, y)][:limit]
    return f"{len(a)} vs {len(b)} rows; first differing pairs (spark, SQL): {pairs}"
