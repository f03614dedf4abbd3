"""Streaming order-item validation: each distinct valid line loads once, each removed row is set aside once.

The stream is read twice in one query: as it is, and through Spark's
streaming de-duplication, whose state remembers every complete line seen so
far and lets only its first copy pass.  Comparing the two in a batch tells how
many copies of a line are repeats, of this batch or of any earlier one.  The
first copies are classified as in the batch validation.  Loaded lines and
removed rows are appended under the batch's load id, so a replayed batch
replaces itself.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.expand import repeat_rows
from orderlake.operators.validation import LINE, any_null, positive
from orderlake.plans.items import REJECTS, REJECTS_TABLE, VALIDATED_TABLE
from orderlake.schemas import ORDER_LINES
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore
from orderlake.streaming.runner import read_stream, run_until_caught_up, table_source


def known_order_ids(orders: DataFrame) -> DataFrame:
    """Distinct non-null order ids, flagged, for the known-order lookup."""
    return (orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
            .withColumn("_known", F.lit(True)))


def with_first_copies(lines: DataFrame) -> DataFrame:
    """``lines`` with ``is_first`` false, and once more with it true the first copy of each complete line."""
    first = lines.where(~any_null()).dropDuplicates(LINE)
    return lines.withColumn("is_first", F.lit(False)).unionByName(first.withColumn("is_first", F.lit(True)))


def classify_batch(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Each line of a batch with its ``stage`` and the number of ``copies`` at that stage.

    ``rows`` is a batch of :func:`with_first_copies` and ``known`` the output of
    :func:`known_order_ids`.
    """
    counted = rows.groupBy(*LINE).agg(F.count_if(~F.col("is_first")).alias("received"), F.count_if("is_first").alias("first"))
    kept = (F.when(~positive(), "invalid").when(F.col("_known").isNull(), "unknown_order").otherwise("loaded"))
    complete = counted.where(~any_null()).join(known, "order_id", "left").select(*LINE, F.explode(F.array(
        F.struct(kept.alias("stage"), F.col("first").alias("copies")),
        F.struct(F.lit("duplicate").alias("stage"), (F.col("received") - F.col("first")).alias("copies")))).alias("s")).select(*LINE, "s.*")
    nulls = counted.where(any_null()).select(*LINE, F.lit("null_value").alias("stage"), F.col("received").alias("copies"))
    return complete.unionByName(nulls).where("copies > 0")


def stream_item_validation(spark: SparkSession, source: str, known_orders: DataFrame, store: TableStore,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Validate order lines as files arrive (strict positivity).

    The known order ids are computed once and kept (memory, then disk) for
    the run instead of being re-read by every micro-batch.
    """
    known = known_order_ids(known_orders).persist(StorageLevel.MEMORY_AND_DISK)

    def batch(rows: DataFrame, batch_id: int, load: str) -> None:
        staged = classify_batch(rows, known).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.write(VALIDATED_TABLE, staged.where("stage = 'loaded'").select(*LINE), mode="append", load_id=load)
            removed = repeat_rows(staged.where("stage <> 'loaded'").withColumnRenamed("stage", "reject_reason"), "copies")
            store.write(REJECTS_TABLE, removed, mode="append", load_id=load)
        finally:
            staged.unpersist()

    try:
        run_until_caught_up(with_first_copies(read_stream(spark, source, ORDER_LINES, max_files_per_trigger)), batch, checkpoint,
                            "order_items_stream_validation")
    finally:
        known.unpersist()


def read_loaded(store: TableStore) -> DataFrame:
    """Distinct valid lines with a known order, loaded once each."""
    return store.read(VALIDATED_TABLE, ORDER_LINES)


def read_rejects(store: TableStore) -> DataFrame:
    """Every removed row so far with its first reason."""
    return store.read(REJECTS_TABLE, REJECTS)


def order_items_stream_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order-item file through validation; return the loaded lines."""
    work = new_work_dir(spark, "items-stream")
    store = TableStore(spark, f"{work}/tables")
    stream_item_validation(spark, table_source(tables_dir, "order_lines"), read_table(spark, tables_dir, "order_headers"), store,
        f"{work}/checkpoint")
    return read_loaded(store)
