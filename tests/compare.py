"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["rail_lines", "landmark_lines", "landmark_changes", "run_requests", "regions", "rail_nodes", "landmark_sites", "rail_header_lines", "landmark_header_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in values), key=repr)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    got, exp = rows_of(spark_rows), rows_of(duck_rows)
    if got == exp:
        return True, ""
    gs, es = set(got), set(exp)
    return False, f"spark {len(got)} rows, duckdb {len(exp)} rows; only spark {sorted(gs - es, key=repr)[:3]}; only duckdb {sorted(es - gs, key=repr)[:3]}"
