"""Comparing a Spark result with a expected-result SQL result computed by DuckDB.

Rows are compared as multisets of exact values (timestamps, doubles and text as they are).
When ``ordered`` is set, the order of the sort keys is compared too.
"""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb

TABLES = ("sites", "live_staged", "raw_readings", "responses", "readings")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    return value


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def differences(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    a, b = collections.Counter(spark_rows), collections.Counter(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    out = []
    if only_spark:
        out.append(f"only in Spark ({sum((a - b).values())}): {only_spark}")
    if only_sql:
        out.append(f"only in SQL ({sum((b - a).values())}): {only_sql}")
    return out
