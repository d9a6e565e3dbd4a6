"""Helpers to compare a Spark result with DuckDB SQL or with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["exchange", "inbox", "ledger", "postings", "feed_specs", "staff", "departments",
          "tabular_export"]


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def sql_rows(folder: str, sql: str) -> Counter:
    con = duck(folder)
    try:
        return Counter(tuple(norm(v) for v in row) for row in con.sql(sql).fetchall())
    finally:
        con.close()


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in first: {only_left}\nonly in second: {only_right}"
