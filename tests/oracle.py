"""Compare a Spark result with the same query run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tyrebook.sources.tables import SCHEMAS, table_path

_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    if base not in _CONNECTIONS:
        con = duckdb.connect()
        for name in SCHEMAS:
            path = table_path(base, name)
            if os.path.exists(path):
                con.execute(f"create view {name} as select * from read_parquet('{path}')")
        _CONNECTIONS[base] = con
    return _CONNECTIONS[base]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(base: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in duck(base).execute(sql).fetchall()]


def assert_same(df, base: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(base, sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark {g}\n sql   {w}"
