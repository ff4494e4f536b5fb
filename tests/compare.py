"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("restaurant_listings", "listing_feed", "listing_feed_plain")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return dt.datetime.combine(v, dt.time()).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if pd.api.types.is_scalar(v) and pd.isna(v) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def differences(spark_df, sql: str, con, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark DataFrame and a SQL result."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    g, w = _rows(got), _rows(want)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    from collections import Counter
    cg, cw = Counter(g), Counter(w)
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    if extra:
        problems.append(f"unexpected rows {extra}")
    if missing:
        problems.append(f"missing rows {missing}")
    return problems
