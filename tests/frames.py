"""Comparing a Spark result with an expected pandas frame, order-free and with float tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits)
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("float64")
        elif s.dtype == object and len(s) and hasattr(s.dropna().iloc[0] if s.notna().any() else None, "isoformat"):
            out[c] = pd.to_datetime(s)
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda x: x.map(repr)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, e = normalise(actual, digits), normalise(expected, digits)
    assert len(a) == len(e), (len(a), len(e))
    for c in a.columns:
        for x, y in zip(a[c], e[c]):
            if isinstance(x, float) and isinstance(y, float):
                assert np.isclose(x, y, rtol=1e-6, atol=1e-6, equal_nan=True), (c, x, y)
            else:
                assert x == y or (pd.isna(x) and pd.isna(y)), (c, x, y)


def duck(sql: str, folder: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()
