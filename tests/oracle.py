"""Compares a Spark result with reference SQL run in DuckDB over the same landing tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["trip_rows", "unit_snapshots", "employee_snapshots"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck_connection(data_dir)
    cols = ", ".join(f'"{c}"' for c in columns)
    return normalise(con.execute(f"SELECT {cols} FROM ({sql}) AS q").fetchall())


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return normalise(tuple(r) for r in df.select(*columns).collect())


def assert_same(df, data_dir: str, sql: str, columns: list[str] | None = None) -> int:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(data_dir, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark     {g}\n reference {w}"
    return len(got)
