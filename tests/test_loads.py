"""Loads, summary, refresh, schema creation, CSV and JDBC round trips."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from orderlake.plans import loads, refresh, schema
from orderlake.session import new_work_dir
from orderlake.sources import csv
from orderlake.sources.store import TableStore
from tests.helpers import assert_same_rows


def test_load_ids_never_meet(spark):
    store = TableStore(spark, new_work_dir(spark, "test-ids"))
    for load_id in ("a/b", "a b", "a_b", "a_2f_b"):
        assert store.write("t", spark.range(1), mode="append", load_id=load_id) == 1
    assert store.write("t", spark.range(1), mode="append", load_id="a/b") == 1
    assert store.read("t").count() == 4 and store.load_ids("t") == sorted(["a/b", "a b", "a_b", "a_2f_b"])


def test_nightly_refresh_twice_leaves_one_run(spark, sf0001):
    out = new_work_dir(spark, "test-nightly")
    first = refresh.run_nightly_refresh(spark, sf0001, out)
    assert [j for j, _ in first] == list(refresh.JOBS)
    second = refresh.run_nightly_refresh(spark, sf0001, out)
    assert first == second
    store = TableStore(spark, out)
    assert store.read("validated_order_items").count() == dict(first)["order_items_validation_strict"]
    assert store.read("masked_payments").count() == dict(first)["payments_masking"]


def test_nightly_refresh_stops_at_a_failure(spark, sf0001, tmp_path):
    with pytest.raises(refresh.RefreshFailed) as failed:
        refresh.run_nightly_refresh(spark, str(tmp_path / "missing"), new_work_dir(spark, "test-nightly"))
    assert failed.value.job == "shoppers_load" and failed.value.done == []


def test_schema_create_is_idempotent(spark, sf0001):
    location = new_work_dir(spark, "test-warehouse")
    first = schema.retail_schema_create(spark, sf0001, location).collect()
    second = schema.retail_schema_create(spark, sf0001, location).collect()
    assert sorted(first) == sorted(second)
    types = {(r.table_name, r.column_name): r.data_type for r in first}
    assert types[("customer_order_summary", "order_value")] == "decimal(20,2)"
    assert types[("masked_payments", "payment_date")] == "timestamp_ntz"
    assert types[("customer_reviews", "rating")] == "tinyint"
    assert len({r.table_name for r in first}) == 9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schema_load_fills_tables_whose_references_hold(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    location = new_work_dir(spark, "test-schema-load")
    assert_same_rows(schema.retail_schema_load(spark, tables, location), tables, schema.RETAIL_SCHEMA_LOAD_SQL)
    names = ["order_data.order_items", "order_data.payment_details", "order_data.customer_reviews"]
    before = [sorted(map(str, spark.table(n).collect())) for n in names]
    schema.retail_schema_load(spark, tables, location)
    assert [sorted(map(str, spark.table(n).collect())) for n in names] == before
    for child, key, parent in [("orders", "customer_id", "customers"), *[(c, "order_id", "orders") for c in
                               ("order_items", "customer_reviews", "payment_details")],
                               *[(c, "product_id", "products") for c in ("order_items", "customer_reviews")]]:
        orphans = spark.table(f"order_data.{child}").join(spark.table(f"order_data.{parent}"), key, "left_anti")
        assert spark.table(f"order_data.{child}").count() > 0 and orphans.count() == 0
    cards = TableStore(spark, f"{location}/rejects").read("payment_details_rejects").where("card_number is not null").select("card_number")
    assert cards.count() > 0 and cards.where("card_number rlike '[0-9][^0-9]*[0-9][^0-9]*[0-9][^0-9]*[0-9][^0-9]*[0-9]'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip_is_exact(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = {r.table_name: (r.rows_read, r.rows_differing) for r in schema.csv_typed_read(spark, tables).collect()}
    assert all(diff == 0 for _, diff in rows.values()), rows


def test_csv_malformed_lines_and_missing_input(spark, tmp_path):
    path = tmp_path / "items.csv"
    # Made-up lines: one good, one with text in an integer column, one too long.
    path.write_text("order_id,product_id,quantity\n1,2,3\nx,2,3\n4,5,6,7\n")
    from orderlake.schemas import ORDER_LINES
    rows, malformed = csv.read_csv(spark, str(path), ORDER_LINES)
    assert [tuple(r) for r in rows.collect()] == [(1, 2, 3)]
    assert sorted(r.line for r in malformed.collect()) == ["4,5,6,7", "x,2,3"]
    with pytest.raises(FileNotFoundError):
        csv.read_csv(spark, str(tmp_path / "nope.csv"), ORDER_LINES)
    empty = tmp_path / "empty.csv"
    empty.write_text("")
    with pytest.raises(ValueError):
        csv.read_csv(spark, str(empty), ORDER_LINES)


def test_orders_load_rejects_every_row_of_a_shared_id(spark):
    d = dt.date(2021, 1, 1)
    schema_ = "order_id bigint, customer_id bigint, order_date date, total_amount decimal(10,2), status string"
    orders = spark.createDataFrame([(1, 1, d, Decimal("1.00"), "a"), (1, 1, d, Decimal("1.00"), "a"),
                                    (2, 1, d, Decimal("1.00"), "a"), (2, 1, d, Decimal("2.00"), "a"),
                                    (3, 9, d, Decimal("1.00"), "a"), (None, 1, d, Decimal("1.00"), "a"),
                                    (4, 1, d, Decimal("1.00"), "x" * 26)], schema_)
    shoppers = spark.createDataFrame([(1,)], "customer_id bigint")
    from orderlake.operators import loads as ops
    tagged = {(r.order_id, r.total_amount): r.reject_reason for r in ops.tag_orders(orders, shoppers).collect()}
    assert tagged == {(1, Decimal("1.00")): None, (2, Decimal("1.00")): "primary_key:order_id",
                      (2, Decimal("2.00")): "primary_key:order_id", (3, Decimal("1.00")): "foreign_key:customer_id",
                      (None, Decimal("1.00")): "not_null:order_id", (4, Decimal("1.00")): "length:status"}



def test_store_replaces_a_load_that_runs_again(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    numbers = lambda *xs: spark.createDataFrame([(x,) for x in xs], "x int")
    rows = lambda: sorted(r.x for r in store.read("t").collect())
    assert store.write("t", numbers(1, 2), mode="append", load_id="2025-01-01") == 2
    assert store.write("t", numbers(3, 4), mode="append", load_id="b/2") == 2
    assert store.write("t", numbers(5), mode="append", load_id="2025-01-01") == 1
    assert rows() == [3, 4, 5] and store.load_ids("t") == ["2025-01-01", "b/2"]
    assert store.write("t", numbers(1).limit(0), mode="append", load_id="b/2") == 0
    assert rows() == [5]
    with pytest.raises(FileExistsError):
        store.write("t", numbers(6))
    assert store.compact("t", lambda df: df.selectExpr("x + 1 as x")) == 1
    assert rows() == [6]
    assert store.write("t", numbers(7), mode="overwrite") == 1
    assert rows() == [7]


def test_refresh_command_line(spark, sf0001, capsys):
    assert refresh.main([]) == 2
    out = new_work_dir(spark, "test-cli")
    assert refresh.main([sf0001, out]) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in printed] == list(refresh.JOBS)
