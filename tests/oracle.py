"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["shop_events", "landing_lines", "session_fragments", "product_catalog", "bot_reviews"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(_plain)
    return df


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (floats within ``rel``), else a message."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    got, want = _normalize(got), _normalize(want)
    cols = list(got.columns)
    key = [c for c in cols if not pd.api.types.is_float_dtype(got[c])] or cols
    g = got.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    w = want.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            a_na = a is None or a is pd.NaT or a is pd.NA or (isinstance(a, float) and math.isnan(a))
            b_na = b is None or b is pd.NaT or b is pd.NA or (isinstance(b, float) and math.isnan(b))
            if a_na or b_na:
                if a_na != b_na:
                    return f"{c} row {i}: {a!r} vs {b!r}"
                continue
            if isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12):
                    return f"{c} row {i}: {a!r} vs {b!r}"
            elif hasattr(a, "item") or hasattr(b, "item"):
                if (a.item() if hasattr(a, "item") else a) != (b.item() if hasattr(b, "item") else b):
                    return f"{c} row {i}: {a!r} vs {b!r}"
            elif a != b:
                return f"{c} row {i}: {a!r} vs {b!r}"
    return None


def check(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duck(base_dir).execute(sql).df()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    msg = frames_equal(got, want, rel)
    assert msg is None, msg
