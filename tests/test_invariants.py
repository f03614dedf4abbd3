"""Laws that hold whatever the data: partition-count independence,
idempotent cleaning, reconciliation of counts."""

from __future__ import annotations

import pytest
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_loaded_tables_are_queryable_from_sql(spark, sf0001):
    store = TableStore(spark, new_work_dir(spark, "test-register"))
    store.write("t", read_table(spark, sf0001, "order_lines"), mode="overwrite")
    store.register("t", "loaded_lines")
    assert spark.sql("SELECT count(*) FROM loaded_lines").first()[0] == read_table(spark, sf0001, "order_lines").count()
