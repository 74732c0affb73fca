"""Helpers to compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from importlib import resources

import duckdb
import numpy as np
import pandas as pd


def reference_sql(module: str, name: str) -> str:
    """Text of the reference SQL file ``name``.sql kept beside a plans module."""
    package = module.rsplit(".", 1)[0]
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def run_duckdb(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return v.item()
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
    return tuple(out)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rel: float = 1e-9) -> None:
    """Same columns in the same order, and the same multiset of rows up to float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(expected.columns)
    order = list(key) + [c for c in cols if c not in key] if key else cols
    a_rows, e_rows = rows_of(actual, order), rows_of(expected, order)
    for a, e in zip(a_rows, e_rows):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), f"row differs:\n  got      {a}\n  expected {e}"
