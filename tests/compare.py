"""Comparing Spark results with expected DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("invoice_lines", "customer_master", "landed_files", "file_manifest")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value, digits: int):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        if value.is_integer() and abs(value) < 2**53:
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, np.ndarray):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows(df: pd.DataFrame, columns, digits: int) -> list:
    out = [tuple(_norm(v, digits) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows(got, cols, digits), rows(want, cols, digits)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
