"""Helpers for comparing Spark results with the same results stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd


def duck_over_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _cell(v) -> str:
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return "<null>"
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        items = v.tolist() if hasattr(v, "tolist") else list(v)
        return "[" + "\x1f".join(_cell(x) for x in items) + "]"
    if isinstance(v, (pd.Timestamp, dt.date)):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.isoformat()
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if isinstance(v, float):
        return f"{v:.9g}"  # sums in another order may differ in the last bits
    return str(v)


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows)


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same(sdf, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert that a Spark frame and a DuckDB query hold the same rows
    (order ignored, same columns); returns the row count."""
    expected = con.sql(sql).df()
    got = spark_rows(sdf)
    cols = list(expected.columns)
    assert list(got.columns) == cols, f"columns {list(got.columns)} != {cols}"
    g, e = canonical(got, cols), canonical(expected, cols)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{len(g)} vs {len(e)} rows; only in spark: {sorted(gs - es)[:5]}; only in sql: {sorted(es - gs)[:5]}"
        )
    return len(g)
