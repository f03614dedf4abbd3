"""Sales reports over the order, customer, product and review tables.

Every report groups by a name or a category after joining.  To keep the
joins small and safe against hot keys (a shared guest account carries a
few percent of all orders, one product about a tenth of all lines), the fact
rows are first aggregated per join key, with Spark's map-side partial
aggregation, and only the per-key totals are joined.  Sums and counts
decompose, so the result equals grouping the joined rows directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import as_of_date, whole_years_between
from orderlake.functions.numeric import mean_as_double, mean_order_key, rounded_mean

MONEY_SUM = "decimal(20,2)"


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer_id: non-null order ids and the exact sum of amounts."""
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("n_orders"),
        F.sum("total_amount").alias("spend"),
    )


def revenue_per_customer(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Total order revenue per customer name, highest first.

    Orders with a null or unknown customer drop out; namesakes merge; a null
    name is one group; every status and every repeated row counts.
    """
    per_customer = _orders_per_customer(orders.where(F.col("customer_id").isNotNull()))
    named = per_customer.join(shoppers.select("customer_id", "name"), "customer_id")
    return (
        named.groupBy(F.col("name").alias("customer_name"))
        .agg(F.sum("spend").cast(MONEY_SUM).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last())
    )


def _category_pairs(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(category, S, N, L) per order and category, where L lines of the
    category meet order rows whose non-null amounts sum to S over N rows."""
    line_counts = (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    )
    per_category = (
        line_counts.join(products.select("product_id", "category"), "product_id")
        .groupBy("order_id", "category").agg(F.sum("n_lines").alias("n_lines"))
    )
    amounts = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("total_amount").alias("amount_sum"), F.count("total_amount").alias("amount_rows"))
    )
    return per_category.join(amounts, "order_id")


def avg_order_value_by_category(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mean order total per category, each order counted once per matching
    line; rounded to 2 places, halves away from zero; highest first."""
    pairs = _category_pairs(orders, lines, products)
    totals = pairs.groupBy("category").agg(
        F.sum(F.col("amount_sum") * F.col("n_lines")).alias("total"),
        F.sum(F.col("amount_rows") * F.col("n_lines")).alias("n"),
    )
    return (
        totals.orderBy(mean_order_key(F.col("total"), F.col("n")).desc_nulls_last(),
                       F.col("category").asc_nulls_last())
        .select(
            F.col("category").alias("product_category"),
            rounded_mean(F.col("total"), F.col("n"), 2).cast("decimal(11,2)").alias("avg_order_value"),
        )
    )


def orders_by_demographics(shoppers: DataFrame, orders: DataFrame,
                           as_of: str | dt.date | None = None) -> DataFrame:
    """Orders per location and age, keeping customers without orders (count 0)."""
    counts = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"))
    )
    people = shoppers.select("customer_id", "location", "birthdate").join(counts, "customer_id", "left")
    age = whole_years_between(F.col("birthdate"), as_of_date(as_of))
    return (
        people.groupBy(age.alias("customer_age"), F.col("location").alias("customer_location"))
        .agg(F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("total_orders"))
    )


def avg_rating_per_product(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating per product name, 1 place, halves away from zero; highest
    first; products without reviews are left out."""
    per_product = reviews.groupBy("product_id").agg(
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
        F.count("rating").alias("n"),
    )
    named = per_product.join(products.select("product_id", "product_name"), "product_id")
    totals = named.groupBy("product_name").agg(F.sum("rating_sum").alias("total"), F.sum("n").alias("n"))
    return (
        totals.orderBy(mean_order_key(F.col("total"), F.col("n")).desc_nulls_last(),
                       F.col("product_name").asc_nulls_last())
        .select(
            F.col("product_name").alias("product"),
            rounded_mean(F.col("total"), F.col("n"), 1).cast("decimal(5,1)").alias("average_rating"),
        )
    )


def upsell_candidates(orders: DataFrame, shoppers: DataFrame,
                      as_of: str | dt.date | None = None, k: int = 5) -> DataFrame:
    """Top ``k`` (name, signup_date) groups by orders, spend, then tenure.

    Orders whose customer is null or unknown form the group with a null name
    and signup date.  Spark plans the sort and limit as one top-k step.
    """
    per_customer = _orders_per_customer(orders)
    joined = per_customer.join(shoppers.select("customer_id", "name", "signup_date"), "customer_id", "left")
    groups = joined.groupBy("name", "signup_date").agg(
        F.sum("n_orders").cast("bigint").alias("total_orders"),
        F.sum("spend").cast(MONEY_SUM).alias("total_spend"),
    )
    tenure = whole_years_between(F.col("signup_date"), as_of_date(as_of)).alias("tenure_years")
    return (
        groups.select("name", "signup_date", "total_orders", "total_spend", tenure)
        .orderBy(
            F.col("total_orders").desc_nulls_last(), F.col("total_spend").desc_nulls_last(),
            F.col("tenure_years").desc_nulls_last(), F.col("name").asc_nulls_last(),
            F.col("signup_date").asc_nulls_last(),
        )
        .limit(k)
        .select(F.col("name").alias("customer_name"), "total_orders", "total_spend", "tenure_years")
    )


def customer_segmentation(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Spend, purchase count and average order value per customer name.

    Orders without a matching, named shopper drop out; spend of all-null
    amounts is 0.00; the average is null when there is no purchase.
    """
    per_customer = _orders_per_customer(orders.where(F.col("customer_id").isNotNull()))
    named = per_customer.join(
        shoppers.where(F.col("name").isNotNull()).select("customer_id", "name"), "customer_id")
    groups = named.groupBy(F.col("name").alias("customer_name")).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("total_spend"),
        F.sum("n_orders").cast("bigint").alias("purchase_frequency"),
    )
    return groups.select(
        "customer_name", "total_spend", "purchase_frequency",
        mean_as_double(F.col("total_spend"), F.col("purchase_frequency")).alias("avg_order_value"),
    )
