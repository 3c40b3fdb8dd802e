"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["yellow_tripdata", "green_tripdata", "fhv_tripdata", "trip_extracts", "taxi_zones",
          "payment_types", "payment_lookup"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    """Same column names and same rows, in any order."""
    names = [c[0] for c in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], f"spark: {df.columns}; sql: {names}"
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"spark has {sum(got.values())} rows, sql {sum(want.values())}; "
                             f"only in spark: {extra}; only in sql: {missing}")
