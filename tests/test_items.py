"""Order-item validation: SQL oracle, edge cases and reconciliation laws."""

from __future__ import annotations

import os

import pytest
from orderlake.plans import items
from orderlake.session import new_work_dir
from orderlake.sources.store import TableStore
from tests.helpers import assert_same_rows

CASES = [
    ("order_items_validation", items.order_items_validation, items.ORDER_ITEMS_VALIDATION_SQL),
    ("order_items_validation_strict", items.order_items_validation_strict, items.ORDER_ITEMS_VALIDATION_STRICT_SQL),
    ("order_items_rejects", items.order_items_rejects, items.ORDER_ITEMS_REJECTS_SQL),
    ("order_items_load_audit", items.order_items_load_audit, items.ORDER_ITEMS_LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, name, build, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(build(spark, tables), tables, sql)


SCHEMA = "order_id bigint, product_id bigint, quantity int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_reconcile(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    store = TableStore(spark, new_work_dir(spark, "test-items"))
    from orderlake.sources.raw import read_table
    lines = read_table(spark, tables, "order_lines")
    result = items.run_item_validation(lines, read_table(spark, tables, "order_headers"), store, load_id="x")
    rejects = store.read(items.REJECTS_TABLE).count()
    assert lines.count() == result.loaded_rows + rejects
    # A rerun with the same load id does not load twice.
    items.run_item_validation(lines, read_table(spark, tables, "order_headers"), store, load_id="x")
    assert store.read(items.VALIDATED_TABLE).count() == result.loaded_rows
    assert store.read(items.REJECTS_TABLE).count() == rejects
