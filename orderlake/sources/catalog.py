"""Namespaces and typed tables in the Spark catalog, and filling them.

Tables that are joined by order are stored in buckets of ``order_id``, so Spark
joins and groups them by order without moving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.schemas import CUSTOMER_ORDER_SUMMARY, MASKED_PAYMENTS

# Target tables as (namespace, table, source of the columns): a raw table
# whose names, order and types it takes, or a fixed schema.
RETAIL_TARGETS = [
    ("order_data", "customers", "shoppers"),
    ("order_data", "products", "catalog_products"),
    ("order_data", "orders", "order_headers"),
    ("order_data", "order_items", "order_lines"),
    ("order_data", "customer_reviews", "product_reviews"),
    ("order_data", "payment_details", MASKED_PAYMENTS),
    ("payments", "masked_payments", MASKED_PAYMENTS),
    ("order_data_validation", "validated_order_items", "order_lines"),
    ("summary", "customer_order_summary", CUSTOMER_ORDER_SUMMARY),
]
BUCKETED = {"orders", "order_items", "customer_reviews", "payment_details", "validated_order_items"}
BUCKET_KEY = "order_id"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, schemas: dict[str, T.StructType], location: str,
                  targets: list[tuple[str, str, str | T.StructType]] = RETAIL_TARGETS, buckets: int | None = None) -> DataFrame:
    """Create missing namespaces and tables; existing ones are left as they are.

    ``buckets`` is the number of buckets by order, by default that of shuffle
    partitions; choose it so that a bucket of the largest table fits a task.
    Returns one row per table and column with its position and Spark SQL type.
    """
    rows = []
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for namespace, table, source in targets:
        schema = schemas[source] if isinstance(source, str) else source
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location.rstrip('/')}/{namespace}.db'")
        layout = f" CLUSTERED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS" if table in BUCKETED else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({_ddl_columns(schema)}) USING parquet{layout}")
        stored = spark.table(f"{namespace}.{table}").schema
        rows += [(table, f.name, i, f.dataType.simpleString()) for i, f in enumerate(stored.fields, start=1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, column_position int, data_type string")


def fill_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace the rows of the catalog table ``namespace.table``; columns are bound by name."""
    rows = rows.select(*spark.table(table).columns)
    description = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if "Num Buckets" in description:  # one task then writes each bucket, as one file
        rows = rows.repartition(int(description["Num Buckets"]), BUCKET_KEY)
    rows.write.insertInto(table, overwrite=True)
