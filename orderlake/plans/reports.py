"""Sales reports and routines, run over a folder of raw shop tables.

Each ``*_report``-style function here takes ``(spark, tables_dir)`` plus the
report's parameters and returns a lazy DataFrame.  The ``*_SQL`` constants
state the same reports as plain SQL over views named like the tables; the
tests run them in DuckDB as an independent check of the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators import sales
from orderlake.sources.raw import read_table

# A fixed as-of date, for report runs that must give the same rows every day.
FIXED_AS_OF = "2025-01-01"


def revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total order revenue per customer name, highest first."""
    return sales.revenue_per_customer(read_table(spark, tables_dir, "order_headers"),
                                      read_table(spark, tables_dir, "shoppers"))


def avg_order_value_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average order total per product category, once per matching line."""
    return sales.avg_order_value_by_category(read_table(spark, tables_dir, "order_headers"),
                                             read_table(spark, tables_dir, "order_lines"),
                                             read_table(spark, tables_dir, "catalog_products"))


def orders_by_demographics(spark: SparkSession, tables_dir: str,
                           as_of: str | dt.date | None = None) -> DataFrame:
    """Orders per customer location and age, customers without orders included."""
    return sales.orders_by_demographics(read_table(spark, tables_dir, "shoppers"),
                                        read_table(spark, tables_dir, "order_headers"), as_of)


def avg_rating_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average review rating per product name, highest first."""
    return sales.avg_rating_per_product(read_table(spark, tables_dir, "catalog_products"),
                                        read_table(spark, tables_dir, "product_reviews"))


def upsell_candidates(spark: SparkSession, tables_dir: str,
                      as_of: str | dt.date | None = None, k: int = 5) -> DataFrame:
    """The k customers with most orders, then spend, then tenure."""
    return sales.upsell_candidates(read_table(spark, tables_dir, "order_headers"),
                                   read_table(spark, tables_dir, "shoppers"), as_of, k)


def customer_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, purchase count and average order value per customer name."""
    return sales.customer_segmentation(read_table(spark, tables_dir, "order_headers"),
                                       read_table(spark, tables_dir, "shoppers"))


# ---------------------------------------------------------------------------
# Routines callable from SQL
# ---------------------------------------------------------------------------

def register_tables(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Register raw tables as temporary views under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def fold_name(text: str | None) -> str | None:
    """Case-fold, decompose canonically and drop combining marks."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_name_udf(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


REVENUE_ROUTINE_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION revenue_for_customer(cust_name STRING)
RETURNS TABLE (customer_name STRING, total_revenue DECIMAL(20,2))
RETURN
  SELECT max(revenue_for_customer.cust_name) AS customer_name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
  FROM order_headers o LEFT SEMI JOIN shoppers s
    ON o.customer_id = s.customer_id AND s.name = revenue_for_customer.cust_name
  HAVING count(*) > 0
"""

# ``shoppers_folded`` holds each shopper's folded name.
REVENUE_CI_ROUTINE_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION revenue_for_customer_ci(cust_name STRING)
RETURNS TABLE (customer_name STRING, total_revenue DECIMAL(20,2))
RETURN
  SELECT max(revenue_for_customer_ci.cust_name) AS customer_name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
  FROM order_headers o LEFT SEMI JOIN shoppers_folded s
    ON o.customer_id = s.customer_id AND s.folded_name = fold_name(revenue_for_customer_ci.cust_name)
  HAVING count(*) > 0
"""

DEMOGRAPHICS_ROUTINE_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION orders_by_demographics(as_of DATE DEFAULT current_date())
RETURNS TABLE (customer_age INT, customer_location STRING, total_orders BIGINT)
RETURN
  SELECT CAST((m - m % 12) / 12 AS INT) AS customer_age,
         s.location AS customer_location,
         CAST(coalesce(sum(c.n_orders), 0) AS BIGINT) AS total_orders
  FROM (
    SELECT *, CASE WHEN m0 > 0 AND d < 0 THEN m0 - 1 WHEN m0 < 0 AND d > 0 THEN m0 + 1 ELSE m0 END AS m
    FROM (SELECT customer_id, location,
                 (year(orders_by_demographics.as_of) - year(birthdate)) * 12
                   + month(orders_by_demographics.as_of) - month(birthdate) AS m0,
                 day(orders_by_demographics.as_of) - day(birthdate) AS d
          FROM shoppers)) s
  LEFT JOIN (SELECT customer_id, count(*) AS n_orders FROM order_headers
             WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY customer_id) c
    ON s.customer_id = c.customer_id
  GROUP BY 1, 2
"""


def register_routines(spark: SparkSession, tables_dir: str) -> None:
    """Register the shop tables and the SQL routines of this module.

    Afterwards SQL users can call ``revenue_for_customer(:name)``,
    ``revenue_for_customer_ci(:name)`` and ``orders_by_demographics()``.
    """
    register_tables(spark, tables_dir, "order_headers", "shoppers")
    spark.udf.register("fold_name", fold_name_udf)
    folded = F.when(F.col("name").rlike("[^\\x00-\\x7F]"), fold_name_udf("name")).otherwise(F.lower("name"))
    read_table(spark, tables_dir, "shoppers").select("customer_id", folded.alias("folded_name")) \
        .createOrReplaceTempView("shoppers_folded")
    spark.sql(REVENUE_ROUTINE_DDL)
    spark.sql(REVENUE_CI_ROUTINE_DDL)
    spark.sql(DEMOGRAPHICS_ROUTINE_DDL)


def revenue_for_customer(spark: SparkSession, tables_dir: str, cust_name: str | None) -> DataFrame:
    """Total revenue of one customer name through the SQL routine.

    The name is bound as a query parameter, never spliced into the SQL text;
    the equality filter on the name reaches the shoppers scan.  Orders are
    matched with the few shoppers of that name first, so only theirs are summed.
    """
    register_routines(spark, tables_dir)
    return spark.sql("SELECT * FROM revenue_for_customer(:cust_name)", args={"cust_name": cust_name})


def revenue_for_customer_ci(spark: SparkSession, tables_dir: str, cust_name: str | None) -> DataFrame:
    """Revenue of every shopper whose name matches ``cust_name`` ignoring
    letter case and accents (spaces still count), as one row named as given."""
    orders = read_table(spark, tables_dir, "order_headers")
    shoppers = read_table(spark, tables_dir, "shoppers")
    if cust_name is None:
        return spark.createDataFrame([], "customer_name string, total_revenue decimal(20,2)")
    target = fold_name(cust_name)
    # Folding an ASCII name is just lower-casing, which stays in the JVM;
    # only the other names go through Python.
    ascii_name = ~F.col("name").rlike("[^\\x00-\\x7F]")
    plain = shoppers.where(ascii_name & (F.lower(F.col("name")) == F.lit(target))).select("customer_id")
    other = (shoppers.where(~ascii_name).select("customer_id", "name")
             .where(fold_name_udf(F.col("name")) == F.lit(target)).select("customer_id"))
    return (orders.join(plain.unionByName(other), "customer_id", "left_semi")
            .groupBy(F.lit(cust_name).alias("customer_name"))
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue")))


def orders_by_demographics_routine(spark: SparkSession, tables_dir: str,
                                   as_of: str | dt.date | None = None) -> DataFrame:
    """The demographics report through its SQL routine; without ``as_of`` the
    routine uses the current date."""
    register_routines(spark, tables_dir)
    if as_of is None:
        return spark.sql("SELECT * FROM orders_by_demographics()")
    return spark.sql("SELECT * FROM orders_by_demographics(CAST(:as_of AS DATE))",
                     args={"as_of": str(as_of)})


def shopper_name(spark: SparkSession, tables_dir: str, customer_id: int) -> str | None:
    """Name of one shopper, for calling a routine with a real name."""
    rows = (read_table(spark, tables_dir, "shoppers")
            .where(F.col("customer_id") == customer_id).select("name").limit(1).collect())
    return rows[0][0] if rows else None


# ---------------------------------------------------------------------------
# The same reports in plain SQL (DuckDB dialect), over views named as the
# tables.  Means are rounded on whole units with integer division so that
# halves go away from zero exactly.
# ---------------------------------------------------------------------------

def _age_sql(birth: str, as_of: str) -> str:
    return (
        f"CASE WHEN {birth} IS NULL THEN NULL "
        f"WHEN {as_of} >= {birth} THEN (year({as_of}) - year({birth})) - "
        f"CASE WHEN month({as_of}) * 100 + day({as_of}) < month({birth}) * 100 + day({birth}) THEN 1 ELSE 0 END "
        f"ELSE -((year({birth}) - year({as_of})) - "
        f"CASE WHEN month({birth}) * 100 + day({birth}) < month({as_of}) * 100 + day({as_of}) THEN 1 ELSE 0 END) END"
    )


def _rounded_sql(total: str, n: str, places: int) -> str:
    units = f"CAST({total} * {10 ** places} AS HUGEINT)"
    return (
        f"CASE WHEN {n} = 0 OR {total} IS NULL THEN NULL ELSE "
        f"CAST(sign({units}) * ((2 * abs({units}) + {n}) // (2 * {n})) AS DOUBLE) / {10 ** places} END"
    )


REVENUE_PER_CUSTOMER_SQL = """
SELECT s.name AS customer_name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM order_headers o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY s.name
ORDER BY total_revenue DESC NULLS LAST, customer_name ASC NULLS LAST
"""

AVG_ORDER_VALUE_BY_CATEGORY_SQL = f"""
WITH pairs AS (
  SELECT p.category, o.total_amount
  FROM order_headers o JOIN order_lines l ON o.order_id = l.order_id
  JOIN catalog_products p ON l.product_id = p.product_id
)
SELECT category AS product_category,
       CAST({_rounded_sql('sum(total_amount)', 'count(total_amount)', 2)} AS DECIMAL(11,2)) AS avg_order_value
FROM pairs GROUP BY category
ORDER BY sum(total_amount) / nullif(count(total_amount), 0) DESC NULLS LAST, category ASC NULLS LAST
"""

ORDERS_BY_DEMOGRAPHICS_SQL = f"""
SELECT CAST({_age_sql('s.birthdate', "DATE '2025-01-01'")} AS INTEGER) AS customer_age,
       s.location AS customer_location,
       count(o.order_id) AS total_orders
FROM shoppers s LEFT JOIN order_headers o ON s.customer_id = o.customer_id
GROUP BY 1, 2
"""

AVG_RATING_PER_PRODUCT_SQL = f"""
SELECT p.product_name AS product,
       CAST({_rounded_sql('sum(CAST(r.rating AS BIGINT))', 'count(r.rating)', 1)} AS DECIMAL(5,1)) AS average_rating
FROM product_reviews r JOIN catalog_products p ON r.product_id = p.product_id
GROUP BY p.product_name
ORDER BY avg(r.rating) DESC NULLS LAST, product ASC NULLS LAST
"""

UPSELL_CANDIDATES_SQL = f"""
SELECT customer_name, total_orders, total_spend, tenure_years FROM (
  SELECT s.name AS customer_name, s.signup_date,
         count(o.order_id) AS total_orders,
         CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_spend,
         CAST({_age_sql('s.signup_date', "DATE '2025-01-01'")} AS INTEGER) AS tenure_years
  FROM order_headers o LEFT JOIN shoppers s ON o.customer_id = s.customer_id
  GROUP BY s.name, s.signup_date
) g
ORDER BY total_orders DESC NULLS LAST, total_spend DESC NULLS LAST, tenure_years DESC NULLS LAST,
         customer_name ASC NULLS LAST, signup_date ASC NULLS LAST
LIMIT 5
"""

CUSTOMER_SEGMENTATION_SQL = """
SELECT s.name AS customer_name,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(20,2)) AS total_spend,
       count(o.order_id) AS purchase_frequency,
       CASE WHEN count(o.order_id) = 0 THEN NULL
            ELSE CAST(coalesce(sum(o.total_amount), 0) AS DOUBLE) / count(o.order_id) END AS avg_order_value
FROM order_headers o JOIN shoppers s ON o.customer_id = s.customer_id
WHERE s.name IS NOT NULL
GROUP BY s.name
"""

REVENUE_FOR_GUEST_ACCOUNT_SQL = """
SELECT s.name AS customer_name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM order_headers o JOIN shoppers s ON o.customer_id = s.customer_id
WHERE s.name = (SELECT name FROM shoppers WHERE customer_id = 100017)
GROUP BY s.name
"""

REVENUE_FOR_GUEST_ACCOUNT_CI_SQL = """
WITH target AS (SELECT name FROM shoppers WHERE customer_id = 100017)
SELECT (SELECT name FROM target) AS customer_name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM order_headers o JOIN shoppers s ON o.customer_id = s.customer_id
WHERE lower(strip_accents(s.name)) = lower(strip_accents((SELECT name FROM target)))
HAVING count(*) > 0
"""
