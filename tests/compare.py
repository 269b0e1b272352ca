"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def mismatches(spark_rows, duck_rows, limit: int = 5) -> list:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return [("count", len(a), len(b)), ("only_spark", list(sa - sb)[:limit]), ("only_duckdb", list(sb - sa)[:limit])]
    return [(x, y) for x, y in zip(a, b) if x != y][:limit]
