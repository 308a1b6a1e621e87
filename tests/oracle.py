"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every ``<table>.parquet`` of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, float):
        return float(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    parts = []
    for v in row:
        if v is None:
            parts.append((0, ""))
        elif isinstance(v, float):
            parts.append((1, f"{v:.6e}"))
        else:
            parts.append((2, repr(v)))
    return parts


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    """Assert that ``spark_df`` holds the rows of ``expected`` (as a multiset
    unless ``ordered``), comparing floats with relative tolerance ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for x, y in zip(a, b):
        assert all(_close(u, v, rel) for u, v in zip(x, y)), f"spark {x} != oracle {y}"
