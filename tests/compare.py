"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["sales_files", "product_aliases", "crm_events", "lineitem", "orders"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6) if math.isfinite(v) else v))
        elif isinstance(v, (int, bool)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, key=None, rel_tol=1e-9):
    """Compare two (columns, rows) results as multisets; floats within ``rel_tol``."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), (a_cols, e_cols)
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    idx = [a_cols.index(k) for k in key] if key else list(range(len(a_cols)))
    a_sorted = sorted(a_rows, key=lambda r: _sort_key([r[i] for i in idx] + list(r)))
    e_sorted = sorted(e_rows, key=lambda r: _sort_key([r[i] for i in idx] + list(r)))
    for ra, re_ in zip(a_sorted, e_sorted):
        for name, va, ve in zip(a_cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (name, ra, re_)
                elif math.isinf(va) or math.isinf(ve):
                    assert va == ve, (name, ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=rel_tol, abs_tol=1e-12), (name, ra, re_)
            else:
                assert va == ve, (name, ra, re_)
