"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import duckdb

from tests.conftest import TABLES


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    assert s_cols == list(d_cols), (s_cols, d_cols)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    s_sorted, d_sorted = sorted(s_rows, key=key), sorted(d_rows, key=key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    diffs = [(a, b) for a, b in zip(s_sorted, d_sorted) if a != b]
    assert not diffs, diffs[:5]
