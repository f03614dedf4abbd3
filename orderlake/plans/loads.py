"""Load jobs: raw tables into the typed target tables.

Each ``run_*`` job writes the loaded rows and the rejects (with the first
failed constraint) to a :class:`TableStore` and returns the number of rows
loaded.  The functions taking ``(spark, tables_dir)`` run a job into a fresh
folder below the session's checkpoint root and return the loaded table, read
back.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import loads as ops
from orderlake.schemas import CATALOG_PRODUCTS, ORDER_HEADERS, PRODUCT_REVIEWS, SHOPPERS
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore

log = logging.getLogger(__name__)

CUSTOMERS = "customers"
PRODUCTS = "products"
ORDERS = "orders"
REVIEWS = "customer_reviews"


def _write(store: TableStore, table: str, tagged: DataFrame, columns: list[str], mode: str,
           load_id: str | None, keep: bool = False) -> int:
    """Write rejects, then loaded rows.

    ``keep`` holds the tagged rows between the two writes, for jobs whose
    joins cost more than that; the others read their input twice.
    """
    if keep:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(f"{table}_rejects", ops.rejected(tagged, columns), mode=mode, load_id=load_id)
        written = store.write(table, ops.loaded(tagged, columns), mode=mode, load_id=load_id)
    finally:
        tagged.unpersist()
    log.info("%s: %s rows loaded", table, written)
    return written


def run_shoppers_load(shoppers: DataFrame, store: TableStore, mode: str = "overwrite",
                      load_id: str | None = None) -> int:
    """Customers that meet the declared constraints, unchanged."""
    return _write(store, CUSTOMERS, ops.tag_shoppers(shoppers), SHOPPERS.fieldNames(), mode, load_id)


def run_products_load(products: DataFrame, store: TableStore, mode: str = "overwrite",
                      load_id: str | None = None) -> int:
    """Products that meet the declared constraints, unchanged."""
    return _write(store, PRODUCTS, ops.tag_products(products), CATALOG_PRODUCTS.fieldNames(), mode, load_id)


def run_orders_load(orders: DataFrame, shoppers: DataFrame, store: TableStore, mode: str = "overwrite",
                    load_id: str | None = None) -> int:
    """Orders with a unique id, a known customer and the required values."""
    return _write(store, ORDERS, ops.tag_orders(orders, shoppers), ORDER_HEADERS.fieldNames(), mode, load_id,
                  keep=True)


def run_reviews_load(reviews: DataFrame, orders: DataFrame, products: DataFrame, store: TableStore,
                     mode: str = "overwrite", load_id: str | None = None) -> int:
    """Reviews with a rating whose order and product exist."""
    return _write(store, REVIEWS, ops.tag_reviews(reviews, orders, products), PRODUCT_REVIEWS.fieldNames(),
                  mode, load_id, keep=True)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, purpose))


def shoppers_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the shopper file into the customers table."""
    store = _store(spark, "shoppers-load")
    run_shoppers_load(read_table(spark, tables_dir, "shoppers"), store)
    return store.read(CUSTOMERS, SHOPPERS)


def catalog_products_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the product file into the products table."""
    store = _store(spark, "products-load")
    run_products_load(read_table(spark, tables_dir, "catalog_products"), store)
    return store.read(PRODUCTS, CATALOG_PRODUCTS)


def order_headers_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw order file into the orders table."""
    store = _store(spark, "orders-load")
    run_orders_load(read_table(spark, tables_dir, "order_headers"), read_table(spark, tables_dir, "shoppers"), store)
    return store.read(ORDERS, ORDER_HEADERS)


def product_reviews_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the review export into the customer reviews table."""
    store = _store(spark, "reviews-load")
    run_reviews_load(read_table(spark, tables_dir, "product_reviews"), read_table(spark, tables_dir, "order_headers"),
                     read_table(spark, tables_dir, "catalog_products"), store)
    return store.read(REVIEWS, PRODUCT_REVIEWS)


# ---------------------------------------------------------------------------
# The same loads in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

SHOPPERS_LOAD_SQL = """
SELECT * FROM shoppers
WHERE signup_date IS NOT NULL AND birthdate IS NOT NULL
  AND coalesce(length(name) <= 50, true) AND coalesce(length(email) <= 25, true)
  AND coalesce(length(location) <= 25, true) AND coalesce(length(contact) <= 25, true)
"""

CATALOG_PRODUCTS_LOAD_SQL = """
SELECT * FROM catalog_products
WHERE product_name IS NOT NULL AND length(product_name) <= 25
  AND category IS NOT NULL AND length(category) <= 25 AND price IS NOT NULL
"""

ORDER_HEADERS_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_headers)
SELECT * FROM d
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM d WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
  AND customer_id IN (SELECT customer_id FROM shoppers)
  AND order_date IS NOT NULL AND total_amount IS NOT NULL
  AND coalesce(length(status) <= 25, true)
"""

PRODUCT_REVIEWS_LOAD_SQL = """
SELECT * FROM product_reviews
WHERE rating IS NOT NULL
  AND order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  AND product_id IN (SELECT product_id FROM catalog_products)
"""
