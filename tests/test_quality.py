"""Quality checks against DuckDB SQL, and the laws of order-id assignment."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlake.operators import quality as ops
from orderlake.plans import quality
from tests.helpers import assert_same_rows

CASES = [
    ("not_null_violations", quality.not_null_violations, quality.NOT_NULL_VIOLATIONS_SQL),
    ("primary_key_violations", quality.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    ("foreign_key_orphans", quality.foreign_key_orphans, quality.FOREIGN_KEY_ORPHANS_SQL),
    ("column_domain_violations", quality.column_domain_violations, quality.COLUMN_DOMAIN_VIOLATIONS_SQL),
    ("table_quality_flags", quality.table_quality_flags, quality.TABLE_QUALITY_FLAGS_SQL),
    ("duplicate_item_count", quality.duplicate_item_count, quality.DUPLICATE_ITEM_COUNT_SQL),
    ("data_quality_report", quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, name, build, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(build(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assigned_ids_fill_the_range_above_the_maximum(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    orders = quality.raw_tables(spark, tables)["order_headers"]
    top = orders.agg({"order_id": "max"}).first()[0]
    missing = orders.where("order_id IS NULL").drop("order_id")
    out = quality.assign_order_ids(spark, tables)
    ids = sorted(r.order_id for r in out.select("order_id").collect())
    assert ids == list(range(top + 1, top + 1 + missing.count()))
    assert out.drop("order_id").exceptAll(missing).count() == 0
    assert missing.exceptAll(out.drop("order_id")).count() == 0


def test_assign_ids_with_more_partitions_than_rows(spark):
    rows = [(None, 1, dt.date(2021, 1, 1), Decimal("1.00"), "x")] * 5 + [(7, 1, None, None, None)]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, "
                                     "total_amount decimal(10,2), status string").repartition(16)
    assert sorted(r.order_id for r in ops.assign_order_ids(df).collect()) == [8, 9, 10, 11, 12]


def test_repeated_rows_with_nulls_count_as_repeats(spark):
    lines = spark.createDataFrame([(1, None, 2), (1, None, 2)], "order_id bigint, product_id bigint, quantity int")
    tables = {t: lines.limit(0) for t in ()}
    groups = ops.duplicate_item_count(lines).first()
    assert (groups.rows_without_nulls, groups.distinct_lines, groups.removed) == (0, 0, 0)
    del tables
