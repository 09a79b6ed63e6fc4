"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_messages", "quote_responses", "store_writes", "listings", "latest_board"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c].astype("datetime64[us]")
            out[c] = col.astype(str).where(col.notna(), None)
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keys = [df[c].astype(str) for c in df.columns]
    order = np.lexsort(list(reversed(keys))) if keys else np.arange(len(df))
    return df.iloc[order].reset_index(drop=True)


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _sort(_normalise(got)), _sort(_normalise(want))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av, bv = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            same = np.isclose(av, bv, rtol=rel, atol=1e-12, equal_nan=True)
            assert same.all(), f"column {c} differs at {np.where(~same)[0][:5]}: {av[~same][:5]} vs {bv[~same][:5]}"
        else:
            an = a.where(a.notna(), None).astype(object).map(lambda v: None if v is None else str(v))
            bn = b.where(b.notna(), None).astype(object).map(lambda v: None if v is None else str(v))
            diff = (an != bn) & ~(an.isna() & bn.isna())
            assert not diff.any(), f"column {c} differs: {list(an[diff][:5])} vs {list(bn[diff][:5])}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
