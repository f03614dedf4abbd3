"""Streaming customer order summary with running totals in the state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.summary import SUMMARY_COLUMNS, VALUE, latest_totals
from orderlake.schemas import CUSTOMER_ORDER_SUMMARY, ORDER_HEADERS
from orderlake.session import new_work_dir
from orderlake.sources.store import TableStore
from orderlake.streaming.runner import read_stream, run_until_caught_up, table_source


def running_totals(orders: DataFrame) -> DataFrame:
    """Streaming per-customer totals; Spark keeps them in checkpointed state.

    No watermark: late rows count like any other, and the state holds one
    entry per customer, which is the size of the summary itself.
    """
    return (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count("order_id").alias("order_count"), F.sum("total_amount").alias("order_value")))


STATE_TABLE = "customer_order_summary_totals"
TOTALS = T.StructType(CUSTOMER_ORDER_SUMMARY.fields + [T.StructField("batch_seq", T.LongType())])


def stream_customer_summary(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Keep the summary current as order rows arrive.

    Each micro-batch carries the new running totals of the customers it
    touched (update mode).  They are appended with the batch number, under
    the batch's load id so a replay replaces itself; reading keeps each
    customer's totals from the latest batch (:func:`read_summary`), so do not
    read the stored files directly.  Writes are O(batch);
    :func:`compact_totals` is a job of its own.
    """
    def batch(changed: DataFrame, batch_id: int, load: str) -> None:
        if batch_id == 0 and store.exists(STATE_TABLE) and store.load_ids(STATE_TABLE) != [load]:
            raise ValueError(f"{store.root}/{STATE_TABLE} holds another stream's running figures; "
                             "restart that stream with its own checkpoint, or use a new store")
        rows = changed.select("customer_id", F.col("order_count").cast("bigint"),
                              F.coalesce(F.col("order_value"), F.lit(0)).cast(VALUE).alias("order_value"),
                              F.lit(batch_id).cast("bigint").alias("batch_seq"))
        store.write(STATE_TABLE, rows, mode="append", load_id=load)

    stream = running_totals(read_stream(spark, source, ORDER_HEADERS, max_files_per_trigger))
    run_until_caught_up(stream, batch, checkpoint, "customer_summary_stream", output_mode="update")


def compact_totals(store: TableStore) -> int:
    """Rewrite the totals as one row per customer."""
    return store.compact(STATE_TABLE, reduce=latest_totals)


def read_summary(store: TableStore) -> DataFrame:
    """The current summary: each customer's totals from the latest batch."""
    return latest_totals(store.read(STATE_TABLE, TOTALS)).select(*SUMMARY_COLUMNS)


def register_summary(store: TableStore, view: str = "customer_order_summary") -> DataFrame:
    """Expose the running summary to SQL: one row per customer, as of the last committed batch."""
    summary = read_summary(store)
    summary.createOrReplaceTempView(view)
    return summary


def customer_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order file into the summary; return the final table."""
    work = new_work_dir(spark, "summary-stream")
    store = TableStore(spark, f"{work}/tables")
    stream_customer_summary(spark, table_source(tables_dir, "order_headers"), store,
        f"{work}/checkpoint")
    return read_summary(store)
