"""Table specifications of the retail schema.

The raw tables arrive as exported; these specs state what the target tables
declare (required columns, keys, foreign keys and text lengths) so that the
quality jobs can check them and the loads can enforce them.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = (
    "shoppers",
    "catalog_products",
    "order_headers",
    "order_lines",
    "product_reviews",
    "card_payments",
)

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("contact", T.StringType()),
])

CATALOG_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("total_amount", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

PRODUCT_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.ByteType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.DateType()),
])

CARD_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_date", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_SCHEMAS = {
    "shoppers": SHOPPERS,
    "catalog_products": CATALOG_PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "product_reviews": PRODUCT_REVIEWS,
    "card_payments": CARD_PAYMENTS,
}

MASKED_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_date", T.TimestampNTZType()),
])

CUSTOMER_ORDER_SUMMARY = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("order_value", T.DecimalType(20, 2)),
])

# Columns the target tables declare NOT NULL, in declared order.
REQUIRED_COLUMNS = {
    "shoppers": ["customer_id", "signup_date", "birthdate"],
    "order_headers": ["order_id", "customer_id", "order_date", "total_amount"],
    "catalog_products": ["product_id", "product_name", "category", "price"],
    "order_lines": ["order_id", "product_id", "quantity"],
    "product_reviews": ["review_id", "order_id", "product_id", "rating"],
    "card_payments": ["payment_id", "order_id"],
}

# Primary key of each table that has one.
PRIMARY_KEYS = {
    "shoppers": "customer_id",
    "order_headers": "order_id",
    "catalog_products": "product_id",
    "product_reviews": "review_id",
    "card_payments": "payment_id",
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("order_headers", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("product_reviews", "order_id", "order_headers", "order_id"),
    ("product_reviews", "product_id", "catalog_products", "product_id"),
    ("card_payments", "order_id", "order_headers", "order_id"),
]

# Declared text widths (VARCHAR(n)) as (table, column, n).
TEXT_LIMITS = [
    ("shoppers", "name", 50),
    ("shoppers", "email", 25),
    ("shoppers", "location", 25),
    ("shoppers", "contact", 25),
    ("catalog_products", "product_name", 25),
    ("catalog_products", "category", 25),
    ("order_headers", "status", 25),
    ("card_payments", "card_type", 20),
    ("card_payments", "card_number", 20),
    ("card_payments", "status", 10),
]

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def text_limits(table: str) -> list[tuple[str, int]]:
    return [(c, n) for t, c, n in TEXT_LIMITS if t == table]
