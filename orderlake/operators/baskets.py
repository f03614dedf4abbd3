"""Products bought together: pair support and confidence over order baskets, and offers made from them."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of lines with both keys and a positive
    quantity; repeated lines and quantities do not matter."""
    return (lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("quantity") > 0))
            .select("order_id", "product_id").distinct())


# Products per pairing task: a basket with more frequent products than this
# is split into chunks, each paired against the whole basket by its own task.
PAIR_CHUNK = 1000

# Order lines per pairing task.  Pairs are counted in memory, and they compress
# so well that partitions sized by their bytes would hold far too many.
PAIR_LINES = 500_000


def cross_sell_pairs(lines: DataFrame, min_orders: int = 20, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Pairs a < b bought together in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if both products do, so baskets are
    first cut down to frequent products (an exact Apriori prune).  Only those
    are paired within an order, and the pair counts are partially aggregated
    before the shuffle.  The frequent-product list is bounded by the catalog
    size and Spark broadcasts it when its measured size allows.

    The pairing join is keyed on (order, chunk): the products of a basket
    with m frequent products are dealt into ceil(m / chunk) chunks on the
    left side, and the whole basket is repeated once per chunk on the right,
    so each pair is produced exactly once and no task pairs more than
    ``chunk`` products against a basket, however large one order is.  The number
    of tasks grows with the lines, so that the memory of one does not.
    """
    tasks = ceil(max(1, lines.count() / PAIR_LINES))
    items = baskets(lines)
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.where(F.col("orders") >= min_orders)
    kept = items.join(frequent.select("product_id"), "product_id").repartition(tasks, "order_id")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_m")) \
        .select("order_id", F.ceil(F.col("_m") / F.lit(chunk)).cast("int").alias("_chunks"))
    sized = kept.join(sizes, "order_id")
    a = sized.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int").alias("_chunk"),
                     F.col("product_id").alias("product_a"))
    b = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"),
                     F.col("product_id").alias("product_b"))
    a, b = (side.repartition(tasks, "order_id", "_chunk") for side in (a, b))
    pairs = (a.join(b, ["order_id", "_chunk"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return (pairs.join(fa, "product_a").join(fb, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_to_b"),
                    (F.col("orders_together") / F.col("orders_b")).alias("confidence_b_to_a")))


# Purchases whose customers are served together by one task.
BLOCK = 2_000_000


def cross_sell_offers(orders: DataFrame, lines: DataFrame, pairs: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each customer the ``k`` products that most often go with what they bought and that they did not buy.

    ``pairs`` is the output of :func:`cross_sell_pairs`.  A product's confidence is
    the greatest that any bought product gives it; equal ones rank by product id.
    Confidences are compared as exact fractions: a pair's shared orders over the
    orders of the bought product.

    Customers are dealt into blocks of about ``block`` purchases.  A block gets one
    list of partners for each product that its customers bought, so what is
    shuffled are purchases and lists, never a row per purchase and partner.
    """
    buyers = orders.where("customer_id is not null and order_id is not null").select("customer_id", "order_id").distinct()
    blocks = ceil(max(1, lines.count() / block))
    bought = (baskets(lines).join(buyers, "order_id").select("customer_id", "product_id").distinct()
              .withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks))))
    one_way = lambda a, b: F.struct(F.col(f"product_{a}").alias("product_id"), F.col(f"product_{b}").alias("offer"),
                                    "orders_together", F.col(f"orders_{a}").alias("orders"))
    partners = (pairs.select(F.inline(F.array(one_way("a", "b"), one_way("b", "a")))).groupBy("product_id", "orders")
                .agg(F.collect_list(F.struct("offer", "orders_together")).alias("partners"))
                .select("product_id", "orders", F.col("partners.offer").alias("offers"), F.col("partners.orders_together").alias("together")))
    lists = bought.select(F.col("block").alias("list_block"), F.col("product_id").alias("paired")).distinct().join(
        partners, F.col("paired") == partners["product_id"]).drop("product_id")
    # Purchases of products without partners matter too: they are not offered again.
    return bought.groupBy("block").cogroup(lists.groupBy("list_block")).applyInArrow(
        lambda purchases, lists: best_offers(purchases, lists, k),
        "customer_id long, offer_rank int, product_id long, confidence double")


def best_offers(purchases: pa.Table, lists: pa.Table, k: int) -> pa.Table:
    """The offers to all customers of one block.

    Every purchase offers the first ``k`` partners that are new to its customer; no
    later one can be among the customer's best ``k``.
    """
    product, orders = lists["paired"].to_numpy(), lists["orders"].to_numpy()
    sizes = pc.list_value_length(lists["offers"]).to_numpy().astype(np.int64)
    of, offer, together = np.repeat(np.arange(len(product)), sizes), *(
        pc.list_flatten(lists[c]).to_numpy().astype(np.int64) for c in ("offers", "together"))
    # The fraction times 2**60, cut to a whole number: different ones of numbers below 2**30 stay different.
    first, rest = np.divmod(together << 30, orders[of])
    exact = (first << 30) + (rest << 30) // orders[of]
    order = np.lexsort((offer, -exact, of))
    offer, exact, confidence = offer[order], exact[order], (together / orders[of])[order]
    starts = np.cumsum(sizes) - sizes

    customer, item = purchases["customer_id"].to_numpy(), purchases["product_id"].to_numpy()
    order = np.lexsort((item, customer))
    customer, item = customer[order], item[order]
    ids, place = np.unique(np.concatenate([item, offer]), return_inverse=True)
    people, who = np.unique(customer, return_inverse=True)
    owned = who * len(ids) + place[:len(item)]  # in order, since people and products are
    offered = place[len(item):]

    by_product = np.argsort(product)
    at = np.searchsorted(product, item, sorter=by_product)
    at = by_product[np.minimum(at, len(product) - 1)] if len(product) else at
    paired = np.flatnonzero(product[at] == item) if len(product) else at[:0]
    best = np.zeros((2, 0), np.int64)  # customers and places in the lists
    for some in np.array_split(paired, len(paired) // 100_000 + 1):
        best = np.concatenate([best, _first_new(who[some], starts[at[some]], sizes[at[some]], owned, offered, len(ids), k)], axis=1)
        # The best confidence of each product, then the best products of each customer.
        best = best[:, np.lexsort((-exact[best[1]], offered[best[1]], best[0]))]
        best = best[:, _starts(best[0] * len(ids) + offered[best[1]])]
        best = best[:, np.lexsort((offered[best[1]], -exact[best[1]], best[0]))]
        best = best[:, _ranks(best[0]) < k]
    return pa.table({"customer_id": people[best[0]], "offer_rank": pa.array(_ranks(best[0]) + 1, pa.int32()),
                     "product_id": offer[best[1]], "confidence": confidence[best[1]]})


def _first_new(who: np.ndarray, start: np.ndarray, size: np.ndarray, owned: np.ndarray, offered: np.ndarray, width: int,
               k: int) -> np.ndarray:
    """Customers and places in the lists of the first ``k`` or more partners of each purchase that are new to its customer."""
    found, new, seen, step = [np.zeros((2, 0), np.int64)], np.zeros(len(who), np.int64), 0, k
    active = np.arange(len(who))
    while len(active):
        n = np.minimum(size[active] - seen, step)
        row = np.repeat(active, n)
        at = np.repeat(start[active] + seen - (np.cumsum(n) - n), n) + np.arange(len(row))
        key = who[row] * width + offered[at]
        fresh = owned[np.minimum(np.searchsorted(owned, key), len(owned) - 1)] != key
        found.append(np.stack([who[row[fresh]], at[fresh]]))
        new += np.bincount(row[fresh], minlength=len(who))
        seen += step
        active = active[(new[active] < k) & (size[active] > seen)]
        step = max(k, min(2 * step, 2_000_000 // max(1, len(active))))
    return np.concatenate(found, axis=1)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where a new key begins in sorted ``keys``."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each row among those of its key in sorted ``keys``, from 0."""
    starts = _starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
