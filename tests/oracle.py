"""Compare a Spark result with a DuckDB statement of the same rule."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["films", "ratings", "rating_lines", "price_bars"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "isoformat"):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[10:].strip("0: ") == "" else str(v)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return out


def assert_same(spark_df, folder: str, sql: str, keys: list[str] | None = None, tol: float = 1e-6) -> None:
    left = spark_df.toPandas()
    right = duck(folder, sql)
    cols = list(left.columns)
    assert list(right.columns) == cols, (cols, list(right.columns))
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    a = sorted(rows_of(left, cols), key=lambda r: repr([r[i] for i in idx]))
    b = sorted(rows_of(right, cols), key=lambda r: repr([r[i] for i in idx]))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
