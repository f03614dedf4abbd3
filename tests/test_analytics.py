"""Analytics: exact pair counts against SQL, sketches within their error
bounds, segments covering every customer, and held-out rating accuracy."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest


def test_cross_sell_small_baskets(spark):
    # Order 3 repeats a line; order 4 has a non-positive quantity.
    lines = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 1, 1), (3, 2, 1),
                                   (4, 1, 0), (4, 2, 1), (5, 3, 1), (None, 1, 1)],
                                  "order_id bigint, product_id bigint, quantity int")
    from orderlake.operators.baskets import cross_sell_pairs
    rows = [tuple(r) for r in cross_sell_pairs(lines, min_orders=2).collect()]
    assert rows == [(1, 2, 3, 3, 4, 1.0, 0.75)]


def test_cross_sell_giant_basket_matches_brute_force(spark):
    # Made-up baskets: six orders hold the same 300 products (all frequent, so
    # each big basket is split into chunks), one also holds 900 rare ones,
    # and small orders share a few products.
    rows = [(o, p, 1) for o in range(1, 7) for p in range(1, 301)]
    rows += [(1, p, 1) for p in range(1000, 1900)]
    rows += [(o, p, 1) for o in range(7, 20) for p in (1, 2, 3, 250)]
    rows += [(o, 7000, 2) for o in range(40, 45)] + [(o, 8000, 1) for o in range(40, 45)]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint, quantity int")
    from itertools import combinations
    from orderlake.operators.baskets import cross_sell_pairs
    baskets_ = defaultdict(set)
    for o, p, q in rows:
        baskets_[o].add(p)
    support = defaultdict(int)
    together = defaultdict(int)
    for items in baskets_.values():
        for p in items:
            support[p] += 1
        for a, b in combinations(sorted(items), 2):
            together[(a, b)] += 1
    want = sorted((a, b, n, support[a], support[b]) for (a, b), n in together.items() if n >= 5)
    got = sorted(tuple(r)[:5] for r in cross_sell_pairs(lines, min_orders=5, chunk=100).collect())
    assert got == want


def test_offers_of_customers_dealt_into_blocks_match_brute_force(spark):
    import random
    from fractions import Fraction

    from orderlake.operators.baskets import cross_sell_offers, cross_sell_pairs
    rng = random.Random(3)
    lines = [(o, min(int(rng.paretovariate(0.7)), 30), 1) for o in range(300) for _ in range(5)]
    orders = [(o, rng.choice([1, 1, 2, *range(3, 60)])) for o in range(300)]
    line_table = spark.createDataFrame(lines, "order_id long, product_id long, quantity int")
    offers = cross_sell_offers(spark.createDataFrame(orders, "order_id long, customer_id long"), line_table,
                               cross_sell_pairs(line_table, min_orders=3), k=5, block=200)
    baskets, owned = {}, {}
    for o, p, _ in lines:
        baskets.setdefault(o, set()).add(p)
    for o, c in orders:
        owned.setdefault(c, set()).update(baskets[o])
    n = {p: sum(p in b for b in baskets.values()) for p in range(1, 31)}
    both = {(a, b): sum(a in x and b in x for x in baskets.values()) for a in n for b in n if a != b}
    want = []
    for c, mine in owned.items():
        best = {b: max((Fraction(both[a, b], n[a]) for a in mine if both[a, b] >= 3), default=0) for b in n if b not in mine}
        ranked = sorted((-f, b) for b, f in best.items() if f)[:5]
        want += [(c, i + 1, b, float(-f)) for i, (f, b) in enumerate(ranked)]
    assert sorted(tuple(r) for r in offers.collect()) == sorted(want)


def test_pairing_tasks_grow_with_the_lines(spark, monkeypatch):
    from orderlake.operators import baskets
    monkeypatch.setattr(baskets, "PAIR_LINES", 10)
    lines = spark.createDataFrame([(i // 4, i % 4, 1) for i in range(130)], "order_id long, product_id long, quantity int")
    pairs = baskets.cross_sell_pairs(lines, min_orders=5)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 13), REPARTITION_BY_NUM") >= 2
    assert {(r.product_a, r.product_b): r.orders_together for r in pairs.collect()}[0, 1] == 33
