"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "yellow_trips",
    "hail_trips",
    "zone_lookup",
    "zone_shapes",
    "gtfs_agency",
    "gtfs_routes",
    "gtfs_calendar",
    "gtfs_trips",
    "gtfs_stop_times",
    "gtfs_shapes",
    "gtfs_stops",
    "gtfs_calendar_dates",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _same(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in cols))
    return out


def assert_same_bag(spark_df, con, sql, rel=1e-9):
    cols, got = rows_of_spark(spark_df)
    exp = rows_of_duck(con, sql, cols)
    assert len(got) == len(exp), (len(got), len(exp))

    def key(r):
        return tuple("" if v is None else (round(v, 6) if isinstance(v, float) else str(v)) for v in r)

    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        assert all(_same(a, b, rel) for a, b in zip(g, e)), (cols, g, e)
