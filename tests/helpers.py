"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, data_dir: str, tables=("ride_bookings", "place_updates", "booking_dictionary", "driver_offers")) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:.6f}") for v in row)


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, abs_tol: float = 0.011, rel_tol: float = 1e-9,
                     sort: bool = True) -> None:
    """Same columns and the same multiset of rows (floats within tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(g) == len(e), (len(g), len(e))
    if sort:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, dt.date) and isinstance(y, dt.date) and (
                isinstance(x, dt.datetime) != isinstance(y, dt.datetime)
            ):
                x = x.date() if isinstance(x, dt.datetime) else x
                y = y.date() if isinstance(y, dt.datetime) else y
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
