"""Comparing Spark results with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["bronze_reviews", "landing_lines", "drift_baseline", "quality_rules", "expected_columns"]


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def same_multiset(left: list[tuple], right: list[tuple]) -> tuple[Counter, Counter]:
    a, b = Counter(left), Counter(right)
    return a - b, b - a


def bag(df) -> Counter:
    """The rows of ``df`` as a multiset (order-free, NULL-safe)."""
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())
