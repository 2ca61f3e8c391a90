"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["raw_pages", "raw_studies", "search_terms"]


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    selected = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {selected} FROM ({sql}) AS q").fetchall()
    con.close()
    return [tuple(normalise(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def differences(left: list[tuple], right: list[tuple], limit: int = 5) -> tuple[list, list]:
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right
