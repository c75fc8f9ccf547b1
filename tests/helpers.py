"""Comparison helpers shared by the tests."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

from basketcast.plans import approx, stored


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _plain(v):
    if isinstance(v, (list, np.ndarray)):
        return str([x.asDict(recursive=True) if hasattr(x, "asDict") else (x.item() if isinstance(x, np.generic) else x) for x in v])
    if hasattr(v, "asDict"):
        return str(v.asDict(recursive=True))
    return None if v is None else str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(_plain)
        elif str(df[c].dtype).startswith("datetime"):
            s = pd.to_datetime(df[c])
            df[c] = s.dt.tz_convert(None) if s.dt.tz is not None else s
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(expected: pd.DataFrame, got: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Equal as multisets of rows; floats within ``rtol``."""
    assert list(expected.columns) == list(got.columns), (list(expected.columns), list(got.columns))
    e, g = normalized(expected), normalized(got)
    assert len(e) == len(g), f"{len(e)} expected rows, {len(g)} rows"
    for c in g.columns:
        if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(e[c]):
            a, b = e[c].astype(float).to_numpy(), g[c].astype(float).to_numpy()
            bad = ~np.isclose(a, b, rtol=rtol, atol=1e-9, equal_nan=True)
            assert not bad.any(), f"column {c}: {a[bad][:3]} expected, {b[bad][:3]} found"
        else:
            a, b = e[c].astype(str).to_numpy(), g[c].astype(str).to_numpy()
            assert (a == b).all(), f"column {c}: {a[a != b][:3]} expected, {b[a != b][:3]} found"
