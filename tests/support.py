"""Helpers for comparing a Spark job with its DuckDB cross-check statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from navwright.sources.tables import table_path

LANDED_TABLES = (
    "scheme_master", "nav_rows", "nav_payloads", "nav_feed", "investor_txns", "portfolio_holdings", "folio_counts",
    "scheme_returns", "index_benchmarks", "house_aum", "sip_monthly", "category_flows",
)


def data_root(scale: str) -> str:
    """Folder of one scale of the landed tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(f"{float(v):.10g}")
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    got = spark_rows(df)
    want = sql_rows(con, sql)
    if ordered:
        assert [tuple(_canon(v) for v in r) for r in got] == [tuple(_canon(v) for v in r) for r in want]
        return
    g, w = canon_rows(got), canon_rows(want)
    if g != w:
        only_g = list((g - w).elements())[:5]
        only_w = list((w - g).elements())[:5]
        raise AssertionError(f"{len(got)} spark rows vs {len(want)} sql rows; spark only {only_g}; sql only {only_w}")
