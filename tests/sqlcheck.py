"""Compare a Spark result with a SQL statement run by DuckDB over the same table files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("trips", "taxi_zones", "zone_points", "borough_centroids", "month_targets", "quote_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    finally:
        con.close()


def assert_same_rows(df, folder: str, sql: str, rel: float = 1e-9):
    """The Spark result and the SQL result hold the same rows, up to float tolerance."""
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: repr(tuple(_norm(v) for v in r)))
    con = duck(folder)
    try:
        want = sorted(
            (tuple(r) for r in con.execute(sql).fetchall()), key=lambda r: repr(tuple(_norm(v) for v in r))
        )
    finally:
        con.close()
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
