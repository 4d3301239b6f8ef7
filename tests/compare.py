"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from urbanair.sources.tables import TABLES, table_path

SIGNIFICANT = 8


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return float(f"{float(v):.{SIGNIFICANT}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(f"{float(v):.{SIGNIFICANT}g}") if abs(v) >= 10 ** SIGNIFICANT else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - sql_rows).elements())[:limit]
    only_sql = list((sql_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
