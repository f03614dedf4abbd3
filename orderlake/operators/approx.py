"""Approximate dashboard figures: distinct buyers and order-value quantiles.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna) that Spark
builds per partition and merges after a small shuffle, so neither needs an
exact distinct or a sort of all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.expand import repeat_rows

# Relative standard error of the distinct-count sketch.
BUYERS_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_buyers_per_location(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per shopper location.

    Customer ids of the order file are de-duplicated first, so that the shared
    guest account does not skew the join; the sketch then spares the second
    shuffle that an exact count of (location, customer) would need.
    """
    buyers = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    located = buyers.join(shoppers.select("customer_id", "location"), "customer_id")
    return (located.groupBy("location")
            .agg(F.approx_count_distinct("customer_id", BUYERS_RSD).cast("double").alias("estimated_buyers")))


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of order totals per category, each order
    counted once per matching line."""
    per_category = (lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                    .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
                    .join(products.select("product_id", "category"), "product_id")
                    .groupBy("order_id", "category").agg(F.sum("n").alias("n")))
    amounts = orders.where(F.col("order_id").isNotNull() & F.col("total_amount").isNotNull()) \
        .select("order_id", "total_amount")
    # Each order row counts once per matching line: repeat its amount by the
    # line count, in bounded pieces.
    pairs = repeat_rows(per_category.join(amounts, "order_id").select("category", "total_amount", "n"), "n")
    q = F.percentile_approx("total_amount", list(QUANTILES), QUANTILE_ACCURACY)
    return (pairs.groupBy("category").agg(q.alias("q"))
            .select(F.col("category").alias("product_category"),
                    *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))
