"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ["accounts", "price_history", "registrations", "survey_answers",
                  "state_incentives", "air_quality"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_equal(a, b, rel: float = 1e-6, abs_tol: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, sql: str, con, keys: list[str] | None = None, rel: float = 1e-6):
    """Assert same columns and same rows (order-insensitive, floats close)."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False)]
    if keys:
        idx = [list(got.columns).index(k) for k in keys]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not rows_equal(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
