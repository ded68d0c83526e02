"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


TABLES = ("start_pages", "captures", "authors", "articles", "historic_articles")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5):
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return only_left, only_right
