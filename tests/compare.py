"""Comparing Spark results with rows from a second engine."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ("kg_nodes", "kg_edges", "kg_lines", "node_updates", "edge_updates", "disease_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory connection with the graph tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_value(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in rows)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    try:
        cursor = con.execute(sql)
        names = [d[0] for d in cursor.description]
        return names, cursor.fetchall()
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str) -> None:
    """The DataFrame and the SQL give the same column names and the same multiset of rows."""
    names, expected = sql_rows(data_dir, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    got = normalized(df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
