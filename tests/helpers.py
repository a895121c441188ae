"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os

import datetime as dt
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["appraisal_layout", "property_lines", "improvement_lines", "detail_lines", "attribute_lines",
          "archetypes", "load_profiles", "meter_readings", "parcels", "footprints", "zip_areas", "zip_county",
          "new_parcels"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _rounded(x):
    if isinstance(x, float):
        return float(f"{x:.7g}")
    if isinstance(x, tuple):
        return tuple(_rounded(y) for y in x)
    return x


def sort_key(row):
    return tuple((x is None, str(type(x)), _rounded(x) if x is not None else 0) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, (float, int)) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, pdf: pd.DataFrame):
    assert list(spark_df.columns) == list(pdf.columns), (spark_df.columns, list(pdf.columns))
    a = sorted(rows_of_spark(spark_df), key=sort_key)
    b = sorted(rows_of_pandas(pdf), key=sort_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _same(x, y), (x, y)
