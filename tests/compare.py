"""Helpers that compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "provider_weekly",
    "provider_weekly_loads",
    "provider_roster",
    "slot_capacity",
    "schedule_views",
    "bookings",
    "network_weekly",
    "subscribers_weekly",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert same_value(a, b), f"row {i} col {j}: {a!r} != {b!r}\n got  {g}\n want {w}"


def assert_matches_sql(df: DataFrame, base_dir: str, sql: str, ordered: bool = False) -> None:
    cols, want = rows_of_sql(duck(base_dir), sql)
    assert df.columns == cols, f"columns differ:\n {df.columns}\n {cols}"
    assert_same_rows(rows_of_spark(df), want, ordered=ordered)
