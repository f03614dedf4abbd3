"""Operational reports against DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from orderlake.plans import monitoring
from tests.helpers import assert_same_rows

CASES = [
    ("order_status_report", monitoring.order_status_report, monitoring.ORDER_STATUS_REPORT_SQL),
    ("payments_quarantine_report", monitoring.payments_quarantine_report,
     monitoring.PAYMENTS_QUARANTINE_REPORT_SQL),
    ("late_payment_messages", monitoring.late_payment_messages, monitoring.LATE_PAYMENT_MESSAGES_SQL),
    ("repeat_customer_rate", monitoring.repeat_customer_rate, monitoring.REPEAT_CUSTOMER_RATE_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monitoring_matches_sql(spark, name, build, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(build(spark, tables), tables, sql)


def test_status_variants_fold_together(spark, sf001):
    statuses = {r.status for r in monitoring.order_status_report(spark, sf001).collect()}
    assert all(s is None or (s == s.strip().lower() and "  " not in s) for s in statuses)


def test_lateness_does_not_depend_on_the_session_zone(spark, sf001):
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    base = sorted((tuple(r) for r in monitoring.late_payment_messages(spark, sf001).collect()), key=key)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = sorted((tuple(r) for r in monitoring.late_payment_messages(spark, sf001).collect()), key=key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base


def test_repeat_window_edges(spark):
    import datetime as dt
    from decimal import Decimal

    from orderlake.operators.monitoring import repeat_customer_rate
    d = dt.date(2021, 1, 1)
    orders = spark.createDataFrame(
        [(1, 1, d, Decimal("1.00"), "x"), (2, 1, d + dt.timedelta(days=90), Decimal("1.00"), "x"),
         (3, 2, d, Decimal("1.00"), "x"), (4, 2, d + dt.timedelta(days=91), Decimal("1.00"), "x"),
         (5, 3, d, Decimal("1.00"), "x"), (6, 3, d, Decimal("1.00"), "x"),
         (None, 4, d, Decimal("1.00"), "x"), (7, 4, d, Decimal("1.00"), "x"), (8, 4, None, None, "x")],
        "order_id bigint, customer_id bigint, order_date date, total_amount decimal(10,2), status string")
    shoppers = spark.createDataFrame([(i, dt.date(2020, 5, 17)) for i in (1, 2, 3, 4)],
                                     "customer_id bigint, signup_date date")
    row = repeat_customer_rate(orders, shoppers).first()
    assert (row.signup_month, row.buyers, row.repeat_buyers, row.repeat_rate) == (dt.date(2020, 5, 1), 4, 1, 0.25)
