"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("shoppers", "catalog_products", "order_headers", "order_lines", "product_reviews", "card_payments")


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def canonical(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_key)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str):
    got = canonical(spark_rows(df))
    want = canonical(duckdb_rows(tables_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
