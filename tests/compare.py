"""Comparing a Spark result with a DuckDB check query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "sales_staging", "customers_staging", "inventory_staging", "products", "stores",
    "store_day_summary", "sales_messages", "product_corrections", "store_corrections",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, int):
        return ("d", str(Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"{sum(only_a.values())} rows only in spark, {sum(only_b.values())} only in the check query\n"
        f"spark: {list(only_a)[:limit]}\ncheck: {list(only_b)[:limit]}"
    )
