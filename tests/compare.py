"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("locations", "raw_payloads", "weather_lake", "load_runs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, columns: list[str], digits: int) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql: str, columns: list[str], digits: int) -> Counter:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return Counter(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, digits: int = 10) -> tuple[Counter, Counter]:
    """Rows only in Spark, rows only in SQL (as multisets)."""
    cols = spark_df.columns
    a = rows_of_spark(spark_df, cols, digits)
    b = rows_of_sql(con, sql, cols, digits)
    return a - b, b - a
