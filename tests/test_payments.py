"""Payment masking: SQL oracle, masking edge cases and laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from orderlake.functions.dates import parse_payment_date
from orderlake.plans import payments
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore
from tests.helpers import assert_same_rows

CASES = [
    ("payments_masking", payments.payments_masking, payments.PAYMENTS_MASKING_SQL),
    ("payments_masking_strict", payments.payments_masking_strict, payments.PAYMENTS_MASKING_STRICT_SQL),
    ("masked_payments_scan", payments.masked_payments_scan, payments.PAYMENTS_MASKING_SQL),
    ("payment_date_parse_failures", payments.payment_date_parse_failures, payments.PAYMENT_DATE_PARSE_FAILURES_SQL),
    ("pan_exposure_scan", payments.pan_exposure_scan, payments.PAN_EXPOSURE_SCAN_SQL),
    ("payments_latest_upsert", payments.payments_latest_upsert, payments.PAYMENTS_LATEST_UPSERT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payments_match_sql(spark, name, build, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(build(spark, tables), tables, sql)


# Card numbers below are made up for the test.
CARDS = [
    ("0000-1111 2222-3333", "************3333", "************3333"),
    ("0000-111111-22222", "000011111122222", "***********2222"),
    ("1234567890123456.0", "1234567890123456.0", "**************56.0"),
    ("12", "12", "**"),
    ("", "", ""),
    (None, None, None),
]


def test_date_layouts(spark):
    df = spark.createDataFrame([(s,) for s in ["2020-03-04", "3/4/2020", " 2020-03-04T10:00:00", "25/03/2021",
                                               "2021-02-30", "junk", None, "  "]], "s string")
    got = [r.t for r in df.select(parse_payment_date(F.col("s")).alias("t")).collect()]
    assert got[:3] == [dt.datetime(2020, 3, 4), dt.datetime(2020, 3, 4), dt.datetime(2020, 3, 4, 10)]
    assert got[3:] == [None] * 5


def test_no_sixteen_character_card_is_exposed(spark, sf001):
    rows = payments.masked_payments_scan(spark, sf001)
    assert rows.where((F.length("card_number") == 16) & F.col("card_number").rlike("[0-9]{5}")).count() == 0


def test_parsing_does_not_depend_on_the_session_zone(spark):
    # 02:30 on 14 March 2021 does not exist in New York (clocks jump from 2 to 3).
    df = spark.createDataFrame([("2021-03-14 02:30:00",), ("3/14/2021 2:30",), ("2021-11-07T01:30:00",),
                                ("1969-12-31 23:59:59",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.t for r in df.select(parse_payment_date(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 2, 30),
                   dt.datetime(2021, 11, 7, 1, 30), dt.datetime(1969, 12, 31, 23, 59, 59)]


def test_quarantine_never_stores_a_card_number(spark, sf0001):
    # Made-up card numbers of 15 and 19 digits on messages with an unreadable time.
    feed = read_table(spark, sf0001, "card_payments").limit(2).withColumns({
        "payment_date": F.lit("no time"),
        "card_number": F.when(F.col("payment_id") % 2 == 0, "123456789012345").otherwise("1234567890123456789")})
    store = TableStore(spark, new_work_dir(spark, "test-quarantine"))
    payments.run_payments_masking(feed, store)
    cards = [r.card_number for r in store.read(payments.QUARANTINE_TABLE).collect()]
    assert len(cards) == 2 and all(sum(ch.isdigit() for ch in c) == 4 for c in cards)
