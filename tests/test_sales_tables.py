"""Sales, follow-up, database and repair tables against plain SQL; exact order of equal means; clean and rerun loads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlake.operators import sales
from orderlake.plans import items, reports
from orderlake.session import new_work_dir
from orderlake.sources.store import TableStore


def test_equal_means_follow_the_category(spark):
    orders = spark.createDataFrame([(i, 1, dt.date(2021, 1, 1), Decimal("0.10"), "x") for i in range(4)],
                                   "order_id long, customer_id long, order_date date, total_amount decimal(10,2), status string")
    lines = spark.createDataFrame([(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 2, 1)], "order_id long, product_id long, quantity int")
    products = spark.createDataFrame([(1, "Aaa"), (2, "Bbb")], "product_id long, category string")
    got = sales.avg_order_value_by_category(orders, lines, products).collect()
    assert [r.product_category for r in got] == ["Aaa", "Bbb"]


def test_clean_lines_give_no_rejects_and_a_rerun_replaces_its_load(spark):
    lines = spark.createDataFrame([(1, 1, 1)], "order_id long, product_id long, quantity int")
    store = TableStore(spark, new_work_dir(spark, "test-clean"))
    assert items.run_item_validation(lines, lines, store, load_id="a").loaded_rows == 1
    assert store.read(items.REJECTS_TABLE, items.REJECTS).count() == 0
    assert items.run_item_validation(lines, lines, store, load_id="a").loaded_rows == 1
    assert store.read(items.VALIDATED_TABLE).count() == 1


def test_folded_name_routine_is_callable_from_sql(spark, sf0001):
    name = reports.shopper_name(spark, sf0001, 100017)
    reports.register_routines(spark, sf0001)
    got = spark.sql("SELECT * FROM revenue_for_customer_ci(:n)", args={"n": name.upper()}).collect()
    want = reports.revenue_for_customer_ci(spark, sf0001, name).collect()
    assert len(got) == 1 and got[0].total_revenue == want[0].total_revenue
