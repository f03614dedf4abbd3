"""Payment masking jobs over the raw payment feed.

``run_payments_masking`` is the load job; the functions taking
``(spark, tables_dir)`` run it into a fresh folder below the session's
checkpoint root and return what was written, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.operators import payments as ops
from orderlake.schemas import MASKED_PAYMENTS
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore

log = logging.getLogger(__name__)

MASKED_TABLE = "masked_payments"
QUARANTINE_TABLE = "payments_quarantine"
LATEST_TABLE = "payments_latest_messages"


def run_payments_masking(payments: DataFrame, store: TableStore, policy: str = "exact16",
                         load_id: str | None = None, mode: str = "append") -> int:
    """Mask, parse and append the six columns to the masked payments table.

    Messages with an unparseable payment time go to the quarantine table
    (with the masked card only).  Both writes carry ``load_id``, so a rerun
    replaces the rows of the same load.  The feed is read once for each: the job
    has no shuffle, so a second read costs less than keeping the whole feed.
    Returns the rows written.
    """
    masked = ops.with_masking(payments, policy)
    store.write(QUARANTINE_TABLE, ops.quarantine(masked), mode=mode, load_id=load_id)
    written = store.write(MASKED_TABLE, ops.loadable(masked), mode=mode, load_id=load_id)
    log.info("payments: %d rows written to %s", written, MASKED_TABLE)
    return written


def run_latest_upsert(payments: DataFrame, store: TableStore, policy: str = "exact16",
                      load_id: str | None = None) -> int:
    """Merge the latest masked message of each payment into the latest table.

    The table is merged on read: each batch appends only its own latest
    message per payment (O(batch) to write), under its load id so a replayed
    batch replaces itself, and :func:`read_latest` keeps the message with the
    greatest received_at per payment.  A stored row is therefore replaced
    only by a later message, whatever the order of the batches.  Do not read
    the stored files directly: they hold several rows of one payment.
    :func:`compact_latest`, run on a schedule of its own, keeps reads cheap.
    """
    return store.write(LATEST_TABLE, ops.latest_masked(payments, policy), mode="append", load_id=load_id)


def compact_latest(store: TableStore) -> int:
    """Rewrite the stored messages as one row per payment."""
    return store.compact(LATEST_TABLE, reduce=ops.latest_per_payment)


def register_latest(store: TableStore, view: str = "payments_latest") -> DataFrame:
    """Expose the latest state to SQL: one row per payment, as of the last committed batch."""
    latest = read_latest(store)
    latest.createOrReplaceTempView(view)
    return latest


def read_latest(store: TableStore) -> DataFrame:
    """The latest-state table: one row per payment."""
    return ops.latest_per_payment(store.read(LATEST_TABLE, _latest_schema()))


def _latest_schema() -> T.StructType:
    return T.StructType(MASKED_PAYMENTS.fields + [T.StructField("received_at", T.TimestampType())])


def _masked(spark: SparkSession, tables_dir: str, policy: str) -> TableStore:
    store = TableStore(spark, new_work_dir(spark, "payments"))
    run_payments_masking(read_table(spark, tables_dir, "card_payments"), store, policy, load_id="payments")
    return store


def payments_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked payments loaded with the exact 16-character rule."""
    return _masked(spark, tables_dir, "exact16").read(MASKED_TABLE, MASKED_PAYMENTS)


def payments_masking_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked payments loaded hiding all but the last four characters."""
    return _masked(spark, tables_dir, "all").read(MASKED_TABLE, MASKED_PAYMENTS)


def masked_payments_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the masked payments table after one load."""
    return _masked(spark, tables_dir, "exact16").read(MASKED_TABLE, MASKED_PAYMENTS).select(*ops.MASKED_COLUMNS)


def payment_date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages whose payment time cannot be parsed."""
    return ops.payment_date_parse_failures(read_table(spark, tables_dir, "card_payments"))


def pan_exposure_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose card still shows more than four digits once masked."""
    return ops.pan_exposure(read_table(spark, tables_dir, "card_payments"))


def payments_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest masked message per payment, kept by merge."""
    store = TableStore(spark, new_work_dir(spark, "payments-latest"))
    run_latest_upsert(read_table(spark, tables_dir, "card_payments"), store, load_id="feed")
    return read_latest(store)


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_PARSE = ("try_strptime(trim(payment_date), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', "
          "'%m/%d/%Y %H:%M', '%m/%d/%Y'])")
_BLANK = "(payment_date IS NULL OR trim(payment_date) = '')"
_NORM = "regexp_replace(card_number, '[- ]', '', 'g')"
_MASK16 = f"CASE WHEN length({_NORM}) = 16 THEN '************' || right({_NORM}, 4) ELSE {_NORM} END"
_MASK_ALL = (f"CASE WHEN length({_NORM}) > 4 THEN repeat('*', length({_NORM}) - 4) || right({_NORM}, 4) "
             f"ELSE repeat('*', length({_NORM})) END")


def _masking_sql(mask: str) -> str:
    return (f"SELECT payment_id, order_id, card_type, {mask} AS card_number, status, "
            f"CAST({_PARSE} AS TIMESTAMP) AS payment_date FROM card_payments "
            f"WHERE {_BLANK} OR {_PARSE} IS NOT NULL")


PAYMENTS_MASKING_SQL = _masking_sql(_MASK16)
PAYMENTS_MASKING_STRICT_SQL = _masking_sql(_MASK_ALL)

PAYMENT_DATE_PARSE_FAILURES_SQL = f"""
SELECT DISTINCT ON (payment_id, received_at) payment_id, received_at, payment_date, {_MASK16} AS card_number
FROM card_payments WHERE NOT {_BLANK} AND {_PARSE} IS NULL
"""

PAN_EXPOSURE_SCAN_SQL = f"""
SELECT payment_id, CAST(max(d) AS INTEGER) AS exposed_digits FROM (
  SELECT payment_id, length(regexp_replace({_MASK16}, '[^0-9]', '', 'g')) AS d FROM card_payments)
WHERE d >= 5 GROUP BY payment_id
"""

PAYMENTS_LATEST_UPSERT_SQL = f"""
SELECT payment_id, order_id, card_type, {_MASK16} AS card_number, status,
       CAST({_PARSE} AS TIMESTAMP) AS payment_date, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) AS rn FROM card_payments)
WHERE rn = 1
"""
