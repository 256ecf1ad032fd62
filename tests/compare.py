"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ["tweets", "tweet_lines", "ranking_lines", "watchlist_lines", "adjacency_lines",
          "weight_lines"]


def tables_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str, float_tol: float = 1e-6):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
