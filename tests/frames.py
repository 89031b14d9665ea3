"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

TABLES = ("transfer_log", "balance_log", "transfer_rows", "events", "customer")


def duckdb_run(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.map(lambda v: type(v) is datetime.date).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("Float64").astype(object)
        s = s.astype(object).where(s.notna(), None)
        out[c] = s.map(lambda v: None if v is None else (int(v) if isinstance(v, float) and v.is_integer() else v))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    """Spark DataFrame and pandas frame hold the same multiset of rows."""
    got = spark_df.toPandas()
    cols = list(columns or got.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    exp = expected[cols]
    a = _normal(got).astype(str).sort_values(cols).reset_index(drop=True)
    b = _normal(exp).astype(str).sort_values(cols).reset_index(drop=True)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = (a != b).any(axis=1)
    if diff.any():
        i = int(diff.idxmax())
        raise AssertionError(f"first differing row {i}:\n{a.iloc[i].to_dict()}\n{b.iloc[i].to_dict()}")
