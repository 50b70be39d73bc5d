"""Helpers to compare a Spark result with DuckDB rows as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

from contrail.specs import TABLE_NAMES


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    return v


def rows(records) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in records)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(spark_df, con, sql: str) -> None:
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert got == want, f"missing {missing}; unexpected {extra}"
