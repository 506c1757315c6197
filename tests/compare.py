"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np

import duckdb
import pandas as pd

RAW_TABLES = ("bronze_customers", "bronze_products", "bronze_stores", "bronze_orders", "bronze_order_items",
              "bronze_order_updates", "bronze_customer_updates", "landed_order_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and not isinstance(v, (list, tuple))
                                        and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_sql: str, con, ignore: tuple[str, ...] = (), rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = con.sql(duck_sql).df()
    cols = [c for c in got.columns if c not in ignore]
    assert sorted(cols) == sorted(c for c in want.columns if c not in ignore), (list(got.columns), list(want.columns))
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
