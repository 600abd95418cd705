"""Comparing a Spark result with a DuckDB statement of the same result, as sets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "contact_versions", "app_versions", "contact_history", "commit_log", "sync_specs",
    "app_requests", "doc_dump",
)


def canon(v):
    """A hashable, zone-free form of a value for comparison."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(canon(x) for x in r) for r in rows)


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, Counter(tuple(canon(x) for x in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"{sum(s_rows.values())} spark rows vs {sum(d_rows.values())} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
