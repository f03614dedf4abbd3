"""The load jobs run from raw CSV exports, as files arrive from the shop.

Each file is read with every column as text (bound by header name), missing
tokens become nulls, and the columns are cast to the declared types.  A line
with the wrong number of fields, or a value that does not cast, is a
``malformed`` reject; the rest go through the same jobs as the Parquet
inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.casts import cast_failed, missing_to_null, to_whole_number
from orderlake.operators.validation import LINE
from orderlake.plans import items, payments, summary
from orderlake.sources.csv import CORRUPT, READ_OPTIONS, _check_input, parse_file
from orderlake.sources.store import TableStore

MALFORMED_ITEMS = "order_items_malformed"
MALFORMED_PAYMENTS = "payments_malformed"
MALFORMED_ORDERS = "orders_malformed"
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status"]


def read_text_csv(spark: SparkSession, path: str, columns: list[str],
                  convert: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Read the named columns of a headered CSV as text, plus ``_corrupt_record``, and store what ``convert`` makes of them.

    Columns are bound by header name, so their order in the file does not
    matter and extra columns are ignored.  Raises if the input is missing or
    empty, or if a named column is absent from the header.
    """
    _check_input(spark, path)
    options = {**READ_OPTIONS, "nullValue": ""}
    header = spark.read.options(**options).csv(path).columns
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"CSV input {path} lacks columns {missing}; its header has {header}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return parse_file(spark, path, schema, options, lambda rows: convert(rows.select(*columns, CORRUPT)))


def _line(columns: Iterable[str]) -> Column:
    """The text of a malformed line."""
    return F.coalesce(F.col(CORRUPT), F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))


def _typed(raw: DataFrame, casts: dict[str, Column]) -> DataFrame:
    """Cast each column; ``_malformed`` has the text of lines that are ragged or do not cast, and is null for others.

    The casts run once; each cast column is then compared with its raw text.
    """
    typed = raw.select(*[parsed.alias(name) for name, parsed in casts.items()],
                       *[F.col(c).alias(f"_raw_{c}") for c in casts], F.col(CORRUPT))
    bad = F.col(CORRUPT).isNotNull()
    for name in casts:
        bad = bad | cast_failed(F.col(f"_raw_{name}"), F.col(name))
    return typed.select(*casts, F.when(bad, _line(f"_raw_{c}" for c in casts)).alias("_malformed"))


def _item_casts() -> dict[str, Column]:
    return {
        "order_id": to_whole_number(F.col("order_id"), truncate=True),
        "product_id": to_whole_number(F.col("product_id")),
        "quantity": to_whole_number(F.col("quantity"), "int"),
    }


def run_order_items_from_csv(spark: SparkSession, items_path: str, orders_path: str, store: TableStore,
                             strict: bool = True, load_id: str | None = None) -> items.ItemLoad:
    """Validate and load an order-item CSV against the ids of an order CSV."""
    lines = read_text_csv(spark, items_path, LINE, lambda raw: _typed(raw, _item_casts()))
    orders = read_text_csv(spark, orders_path, ORDER_COLUMNS, lambda raw: _typed(
        raw, {"order_id": to_whole_number(F.col("order_id"), truncate=True)}))
    store.write(MALFORMED_ITEMS,
                lines.where("_malformed is not null").select(F.col("_malformed").alias("line"), F.lit("malformed").alias("reject_reason")),
                mode="overwrite")
    good = lines.where("_malformed is null").select(*LINE)
    known = orders.where("_malformed is null").select("order_id")
    return items.run_item_validation(good, known, store, strict=strict, load_id=load_id)


PAYMENT_COLUMNS = ["payment_id", "order_id", "card_type", "card_number", "status", "payment_date"]


def _typed_payments(raw: DataFrame) -> DataFrame:
    """Payments with cast ids; malformed lines keep only ``line_sha256`` and ``reject_reason``, which others lack."""
    typed = raw.select(to_whole_number(F.col("payment_id")).alias("_payment"), to_whole_number(F.col("order_id")).alias("_order"), "*")
    reason = (F.when(F.col(CORRUPT).isNotNull(), "wrong number of fields")
              .when(cast_failed(F.col("payment_id"), F.col("_payment")) | cast_failed(F.col("order_id"), F.col("_order")), "id is not a number"))
    text = lambda name: F.when(F.col("reject_reason").isNull(), missing_to_null(F.col(name))).alias(name)
    return typed.withColumn("reject_reason", reason).select(
        F.col("_payment").alias("payment_id"), F.col("_order").alias("order_id"), text("card_type"), text("card_number"),
        text("status"), text("payment_date"), F.lit(None).cast("timestamp").alias("received_at"),
        F.when(F.col("reject_reason").isNotNull(), F.sha2(_line(PAYMENT_COLUMNS), 256)).alias("line_sha256"), "reject_reason")


def run_payments_from_csv(spark: SparkSession, path: str, store: TableStore, policy: str = "exact16",
                          load_id: str | None = None) -> int:
    """Mask and load a payment CSV; columns are picked by name.

    As with every CSV input, empty fields and missing-value tokens in the
    text columns are read as nulls.

    Lines that are ragged or whose ids do not parse are set aside as a hash of
    the line and the reason.  On such a line the card number can stand in any
    column, so no text of it is stored.
    """
    typed = read_text_csv(spark, path, PAYMENT_COLUMNS, _typed_payments)
    store.write(MALFORMED_PAYMENTS, typed.where("reject_reason is not null").select("line_sha256", "reject_reason"), mode="overwrite")
    return payments.run_payments_masking(typed.where("reject_reason is null").drop("line_sha256", "reject_reason"),
                                         store, policy, load_id=load_id)


def run_summary_from_csv(spark: SparkSession, path: str, store: TableStore) -> int:
    """Summarise an order CSV per customer and load the summary."""
    typed = read_text_csv(spark, path, ORDER_COLUMNS, lambda raw: _typed(raw, {
        "order_id": to_whole_number(F.col("order_id"), truncate=True),
        "customer_id": to_whole_number(F.col("customer_id"), truncate=True),
        "order_date": F.trim(missing_to_null(F.col("order_date"))).try_cast("date"),
        "total_amount": F.trim(missing_to_null(F.col("total_amount"))).try_cast("decimal(10,2)"),
        "status": missing_to_null(F.col("status")),
    }))
    store.write(MALFORMED_ORDERS, typed.where("_malformed is not null").select(F.col("_malformed").alias("line")), mode="overwrite")
    return summary.run_summary_load(typed.where("_malformed is null").select(*ORDER_COLUMNS), store)
