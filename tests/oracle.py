"""Comparing a Spark job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "deal_records",
    "page_fetches",
    "contact_pages",
    "property_definitions",
    "property_definitions_prior",
    "object_schemas",
    "deals_current",
]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _cell(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return float(f"{float(v):.{float_places}g}")
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x, float_places) for x in v)
    return v


def rows(df: pd.DataFrame, float_places: int = 10) -> Counter:
    out = Counter()
    for rec in df.itertuples(index=False, name=None):
        out[tuple(_cell(v, float_places) for v in rec)] += 1
    return out


def assert_same(spark_df, sql: str, data_dir: str, float_places: int = 10):
    got = spark_df.toPandas()
    want = run_sql(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, float_places), rows(want, float_places)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
