"""Row-set comparison of a Spark result with a DuckDB reference."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["book_files", "file_removals", "stop_words", "punct_sets", "shelves", "book_catalog", "term_lookups"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list:
    """Rows present on one side only (after normalisation)."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)):
        return []
    sa, sb = set(a), set(b)
    return [("spark", r) for r in a if r not in sb][:limit] + [("duckdb", r) for r in b if r not in sa][:limit]
