"""Compare a Spark result with a DuckDB reference statement, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("standings_log", "league_feeds", "history_standings", "calendar_feeds", "spring_log", "head_to_head_feeds")


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    names, expected = duck_rows(con, sql)
    if list(df.columns) != names:
        return f"columns differ: spark={df.columns} sql={names}"
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (
        f"rows spark={len(got)} sql={len(expected)}; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
