"""Constraint-enforcing loads of the raw tables into the target tables.

Each load tags every row with the first declared constraint it breaks
(``reject_reason``; null when it loads).  Rules are checked in the declared
column order.  Foreign-key checks are joins against the parent's distinct
keys; rows whose key is null are split off before the join so that they do
not all land in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.schemas import text_limits


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate holds (a failure), else null."""
    out = F.lit(None).cast("string")
    for reason, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


# Buckets over which rows with a null key are spread before a shuffle.
NULL_KEY_SPREAD = 1024


def null_key_salt(key: str, columns: list[str]) -> Column:
    """0 for a non-null key; for a null key, a bucket taken from a hash of the
    whole row.  Shuffling on (key, salt) spreads null-key rows over many
    partitions instead of one, while equal rows still meet."""
    return (F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*columns), F.lit(NULL_KEY_SPREAD)))
            .otherwise(F.lit(0)).cast("bigint"))


def flag_known(df: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is non-null and among ``parent_keys``.

    The join is keyed on (column, salt): parent keys carry salt 0, rows with
    a null key never match and are spread by their salt, so one pass over
    ``df`` handles both without a hot null partition.
    """
    # The parent's salt is 0, written as key * 0 so that the optimizer keeps
    # it a join key (a literal would be folded into a filter, and a
    # sort-merge join would then shuffle on the key alone).
    keys = (parent_keys.select(F.col(parent_keys.columns[0]).alias(column))
            .where(F.col(column).isNotNull()).distinct()
            .select(column, (F.col(column) * 0).cast("bigint").alias("_salt"), F.lit(True).alias(flag)))
    salted = df.withColumn("_salt", null_key_salt(column, df.columns))
    return (salted.join(keys, [column, "_salt"], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_salt"))


def _not_null(col: str) -> tuple[str, Column]:
    return f"not_null:{col}", F.col(col).isNull()


def _length(table: str, col: str) -> tuple[str, Column]:
    limit = dict(text_limits(table))[col]
    return f"length:{col}", F.length(F.col(col)) > limit


def tag_shoppers(shoppers: DataFrame) -> DataFrame:
    """Customers: both dates required; name, email, location, contact widths."""
    rules = [_not_null("signup_date"), _not_null("birthdate")]
    rules += [_length("shoppers", c) for c in ("name", "email", "location", "contact")]
    return shoppers.withColumn("reject_reason", first_failure(rules))


def tag_products(products: DataFrame) -> DataFrame:
    """Products: name and category required and at most 25 characters; price required."""
    rules = [_not_null("product_name"), _length("catalog_products", "product_name"),
             _not_null("category"), _length("catalog_products", "category"), _not_null("price")]
    return products.withColumn("reject_reason", first_failure(rules))


def tag_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders: exact repeats count once; the id must be present and carried by
    no different row; the customer must exist; date and amount required;
    status at most 25 characters.

    One hash shuffle on (order_id, salt) serves both the removal of exact
    repeats (equal rows share the id and the salt) and the count of
    different rows per id.  The salt is 0 for rows with an id and spreads
    rows without one (rejected anyway) over many partitions.
    """
    cols = orders.columns
    salted = orders.withColumn("_salt", null_key_salt("order_id", cols)).repartition("order_id", "_salt")
    distinct = salted.dropDuplicates([*cols, "_salt"])
    counted = distinct.withColumn(
        "_shared", F.count(F.lit(1)).over(Window.partitionBy("order_id", "_salt")) > 1).drop("_salt")
    known = flag_known(counted, "customer_id", shoppers.select("customer_id"), "_known")
    rules = [
        _not_null("order_id"),
        ("primary_key:order_id", F.col("order_id").isNotNull() & F.col("_shared")),
        _not_null("customer_id"),
        ("foreign_key:customer_id", ~F.col("_known")),
        _not_null("order_date"),
        _not_null("total_amount"),
        _length("order_headers", "status"),
    ]
    return known.withColumn("reject_reason", first_failure(rules)).drop("_shared", "_known")


def tag_reviews(reviews: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews: a rating is required; order and product must exist."""
    with_order = flag_known(reviews, "order_id", orders.select("order_id"), "_order_known")
    with_product = flag_known(with_order, "product_id", products.select("product_id"), "_product_known")
    rules = [
        _not_null("rating"),
        ("foreign_key:order_id", ~F.col("_order_known")),
        ("foreign_key:product_id", ~F.col("_product_known")),
    ]
    return with_product.withColumn("reject_reason", first_failure(rules)).drop("_order_known", "_product_known")


def tag_items(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order items: no nulls; order and product must exist.  Repeated lines stay."""
    with_order = flag_known(lines, "order_id", orders.select("order_id"), "_order_known")
    with_product = flag_known(with_order, "product_id", products.select("product_id"), "_product_known")
    rules = [*[_not_null(c) for c in ("order_id", "product_id", "quantity")],
             ("foreign_key:order_id", ~F.col("_order_known")), ("foreign_key:product_id", ~F.col("_product_known"))]
    return with_product.withColumn("reject_reason", first_failure(rules)).drop("_order_known", "_product_known")


def tag_payments(masked: DataFrame, orders: DataFrame) -> DataFrame:
    """Masked payments: the order must exist; card type and number at most 20 characters, status at most 10."""
    known = flag_known(masked, "order_id", orders.select("order_id"), "_order_known")
    rules = [_not_null("order_id"), ("foreign_key:order_id", ~F.col("_order_known")),
             *[_length("card_payments", c) for c in ("card_type", "card_number", "status")]]
    return known.withColumn("reject_reason", first_failure(rules)).drop("_order_known")


def loaded(tagged: DataFrame, columns: list[str]) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNull()).select(*columns)


def rejected(tagged: DataFrame, columns: list[str]) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNotNull()).select(*columns, "reject_reason")
