"""Compare a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("player_dim", "player_stats", "kb_triples", "kb_pages", "entity_cache")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    if v is None:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_frame(df) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal as multisets; else a short description of the difference."""
    a, b = rows_of_frame(df), rows_of_sql(con, sql)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
