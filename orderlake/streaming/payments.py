"""Streaming payment jobs: continuous masking and latest-state upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import payments
from orderlake.schemas import CARD_PAYMENTS, MASKED_PAYMENTS
from orderlake.session import new_work_dir
from orderlake.sources.store import TableStore
from orderlake.streaming.runner import read_stream, run_until_caught_up, table_source


def stream_payments_masking(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                            policy: str = "exact16", max_files_per_trigger: int | None = None) -> None:
    """Mask and parse payment messages as they arrive.

    Each micro-batch is written by the batch masking job under the load id
    of the stream and batch, so a batch replayed after a restart is not written twice;
    unparseable payment times go to the quarantine table.  Nothing waits for
    late messages: every message is processed in the batch it arrives in.
    """
    def batch(df: DataFrame, batch_id: int, load: str) -> None:
        payments.run_payments_masking(df, store, policy, load_id=load)

    run_until_caught_up(read_stream(spark, source, CARD_PAYMENTS, max_files_per_trigger), batch, checkpoint,
                        "payments_stream_masking")


def stream_payments_upsert(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                           policy: str = "exact16", max_files_per_trigger: int | None = None) -> None:
    """Merge each micro-batch into the latest-state table keyed by payment.

    A stored row is only replaced by a message with a later received_at, so
    arrival order, batch sizes and replays do not change the final table.
    """
    def batch(df: DataFrame, batch_id: int, load: str) -> None:
        payments.run_latest_upsert(df, store, policy, load_id=load)

    run_until_caught_up(read_stream(spark, source, CARD_PAYMENTS, max_files_per_trigger), batch, checkpoint,
                        "payments_stream_upsert")


def payments_stream_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payment feed through masking; return the loaded table."""
    work = new_work_dir(spark, "payments-stream")
    store = TableStore(spark, f"{work}/tables")
    stream_payments_masking(spark, table_source(tables_dir, "card_payments"), store,
        f"{work}/checkpoint")
    return store.read(payments.MASKED_TABLE, MASKED_PAYMENTS)


def payments_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payment feed into the latest-state table; return it."""
    work = new_work_dir(spark, "payments-upsert-stream")
    store = TableStore(spark, f"{work}/tables")
    stream_payments_upsert(spark, table_source(tables_dir, "card_payments"), store,
        f"{work}/checkpoint")
    return payments.read_latest(store)
