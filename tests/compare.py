"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ["companies_raw", "cards_raw", "transactions_raw", "support_tickets_raw"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        x = float(v)
        return float(f"{x:.9g}") if x != 0 else 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def assert_same(spark_df, con, sql: str):
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = normalized(spark_df.collect())
    want = normalized(rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
