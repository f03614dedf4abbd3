"""Creating and filling the retail schema, and typed CSV round trips of the raw tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import loads, payments
from orderlake.operators.summary import customer_order_summary
from orderlake.operators.validation import validate_items
from orderlake.plans.items import ORDER_ITEMS_VALIDATION_SQL
from orderlake.plans.loads import CATALOG_PRODUCTS_LOAD_SQL, ORDER_HEADERS_LOAD_SQL, PRODUCT_REVIEWS_LOAD_SQL, SHOPPERS_LOAD_SQL
from orderlake.plans.payments import PAYMENTS_MASKING_SQL
from orderlake.plans.sales_tables import PAYMENTS_JDBC_LOAD_SQL
from orderlake.plans.summary import CUSTOMER_ORDER_SUMMARY_SQL
from orderlake.schemas import RAW_TABLES
from orderlake.session import new_work_dir
from orderlake.sources import csv
from orderlake.sources.catalog import RETAIL_TARGETS, create_tables, fill_table
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore


def retail_schema_create(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Create the nine typed, empty target tables (if missing) and list their
    columns.  Column names and types come from the raw tables."""
    schemas = {name: read_table(spark, tables_dir, name).schema for name in RAW_TABLES}
    return create_tables(spark, schemas, location or new_work_dir(spark, "warehouse"))


def run_schema_load(spark: SparkSession, tables_dir: str, rejects: TableStore) -> None:
    """Fill the nine created tables from the raw ones, replacing what they hold.

    Tables are filled in the order of their references, each checked against
    the filled table that it refers to, so every reference holds.  Rows that are
    left out go to ``<table>_rejects`` with the first constraint they break; of
    their card numbers at most the last four characters show.
    """
    raw = lambda name: read_table(spark, tables_dir, name)

    def load(table: str, tagged: DataFrame) -> DataFrame:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fill_table(spark, table, tagged.where("reject_reason is null"))
            removed = tagged.where("reject_reason is not null")
            if "card_number" in removed.columns:
                removed = removed.withColumn("card_number", payments.mask_card(F.col("card_number"), "all"))
            rejects.write(f"{table.split('.')[-1]}_rejects", removed, mode="overwrite")
        finally:
            tagged.unpersist()
        return spark.table(table)

    customers = load("order_data.customers", loads.tag_shoppers(raw("shoppers")))
    products = load("order_data.products", loads.tag_products(raw("catalog_products")))
    orders = load("order_data.orders", loads.tag_orders(raw("order_headers"), customers))
    load("order_data.order_items", loads.tag_items(raw("order_lines"), orders, products))
    load("order_data.customer_reviews", loads.tag_reviews(raw("product_reviews"), orders, products))
    load("order_data.payment_details", loads.tag_payments(payments.latest_masked(raw("card_payments")), orders))

    masked = payments.with_masking(raw("card_payments"))
    load("payments.masked_payments", masked.withColumn("reject_reason", F.when(F.col("date_unparseable"), "format:payment_date")))
    validated = validate_items(raw("order_lines"), raw("order_headers"), strict=False, persist=True)
    try:
        fill_table(spark, "order_data_validation.validated_order_items", validated.loaded())
        rejects.write("validated_order_items_rejects", validated.rejects(), mode="overwrite")
    finally:
        validated.unpersist()
    fill_table(spark, "summary.customer_order_summary", customer_order_summary(raw("order_headers")))


def retail_schema_load(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Create the retail schema's tables where missing, fill them all, and count their rows."""
    location = location or new_work_dir(spark, "warehouse")
    retail_schema_create(spark, tables_dir, location)
    run_schema_load(spark, tables_dir, TableStore(spark, f"{location}/rejects"))
    counts = [(table, spark.table(f"{namespace}.{table}").count()) for namespace, table, _ in RETAIL_TARGETS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def csv_round_trip(spark: SparkSession, table: DataFrame, folder: str) -> tuple[int, int, DataFrame]:
    """Write ``table`` as CSV, read it back with its declared types.

    Returns (rows read, size of the multiset difference in both directions,
    malformed lines).
    """
    csv.write_csv(table, folder)
    rows, malformed = csv.read_csv(spark, folder, table.schema)
    copies = rows.withColumn("_copies", F.lit(1)).unionByName(table.withColumn("_copies", F.lit(-1)))
    left = copies.groupBy(*table.columns).agg(F.abs(F.sum("_copies")).alias("left")).agg(F.coalesce(F.sum("left"), F.lit(0)))
    return rows.count(), left.first()[0], malformed


def csv_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip each raw table through headered CSV with declared types.

    Malformed lines of each file are written to a ``<table>_malformed``
    table next to the CSV files.
    """
    root = new_work_dir(spark, "csv")
    store = TableStore(spark, f"{root}/malformed")
    out = []
    for name in RAW_TABLES:
        read, differing, malformed = csv_round_trip(spark, read_table(spark, tables_dir, name), f"{root}/{name}")
        store.write(f"{name}_malformed", malformed, mode="overwrite")
        out.append((name, read, differing))
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_differing bigint")




# Every table reads back whole: its row count, and nothing differing.
CSV_TYPED_READ_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM {name}"
    for name in RAW_TABLES)


# Rows of each table of the filled schema; "in" refers to the filled parent, not to the raw table.
RETAIL_SCHEMA_LOAD_SQL = f"""
WITH customers AS ({SHOPPERS_LOAD_SQL}), products AS ({CATALOG_PRODUCTS_LOAD_SQL}),
orders AS (SELECT * FROM ({ORDER_HEADERS_LOAD_SQL}) WHERE customer_id IN (SELECT customer_id FROM customers)),
order_items AS (SELECT * FROM order_lines WHERE quantity IS NOT NULL AND order_id IN (SELECT order_id FROM orders)
                AND product_id IN (SELECT product_id FROM products)),
customer_reviews AS (SELECT * FROM ({PRODUCT_REVIEWS_LOAD_SQL}) WHERE order_id IN (SELECT order_id FROM orders)
                     AND product_id IN (SELECT product_id FROM products)),
payment_details AS (SELECT * FROM ({PAYMENTS_JDBC_LOAD_SQL}) WHERE order_id IN (SELECT order_id FROM orders))
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'customer_reviews', count(*) FROM customer_reviews
UNION ALL SELECT 'payment_details', count(*) FROM payment_details
UNION ALL SELECT 'masked_payments', count(*) FROM ({PAYMENTS_MASKING_SQL})
UNION ALL SELECT 'validated_order_items', count(*) FROM ({ORDER_ITEMS_VALIDATION_SQL})
UNION ALL SELECT 'customer_order_summary', count(*) FROM ({CUSTOMER_ORDER_SUMMARY_SQL})
"""
