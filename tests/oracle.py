"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = True) -> None:
    a = normalise(tuple(r) for r in spark_rows)
    b = normalise(duck_rows)
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs: spark {x} duckdb {y}"
