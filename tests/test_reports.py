"""Sales reports: DuckDB SQL as an independent oracle, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators import sales
from orderlake.plans import reports
from tests.helpers import assert_same_rows

CASES = [
    ("revenue_per_customer", lambda s, d: reports.revenue_per_customer(s, d), reports.REVENUE_PER_CUSTOMER_SQL),
    ("avg_order_value_by_category", lambda s, d: reports.avg_order_value_by_category(s, d),
     reports.AVG_ORDER_VALUE_BY_CATEGORY_SQL),
    ("orders_by_demographics", lambda s, d: reports.orders_by_demographics(s, d, "2025-01-01"),
     reports.ORDERS_BY_DEMOGRAPHICS_SQL),
    ("orders_by_demographics_routine", lambda s, d: reports.orders_by_demographics_routine(s, d, "2025-01-01"),
     reports.ORDERS_BY_DEMOGRAPHICS_SQL),
    ("avg_rating_per_product", lambda s, d: reports.avg_rating_per_product(s, d), reports.AVG_RATING_PER_PRODUCT_SQL),
    ("upsell_candidates", lambda s, d: reports.upsell_candidates(s, d, "2025-01-01"), reports.UPSELL_CANDIDATES_SQL),
    ("customer_segmentation", lambda s, d: reports.customer_segmentation(s, d), reports.CUSTOMER_SEGMENTATION_SQL),
    ("revenue_for_customer", lambda s, d: reports.revenue_for_customer(s, d, reports.shopper_name(s, d, 100017)),
     reports.REVENUE_FOR_GUEST_ACCOUNT_SQL),
    ("revenue_for_customer_ci",
     lambda s, d: reports.revenue_for_customer_ci(s, d, reports.shopper_name(s, d, 100017)),
     reports.REVENUE_FOR_GUEST_ACCOUNT_CI_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, build, sql, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(build(spark, tables), tables, sql)


def test_sorted_reports_are_ordered(spark, sf001):
    rows = reports.revenue_per_customer(spark, sf001).collect()
    values = [r.total_revenue for r in rows if r.total_revenue is not None]
    assert values == sorted(values, reverse=True)
    rows = reports.avg_rating_per_product(spark, sf001).collect()
    assert rows[0].average_rating >= rows[-1].average_rating or rows[-1].average_rating is None


def _frames(spark, orders=None, shoppers=None, lines=None, products=None, reviews=None):
    out = {}
    if orders is not None:
        out["orders"] = spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_date date, "
                                                      "total_amount decimal(10,2), status string")
    if shoppers is not None:
        out["shoppers"] = spark.createDataFrame(shoppers, "customer_id bigint, name string, email string, "
                                                          "location string, signup_date date, birthdate date, "
                                                          "contact string")
    if lines is not None:
        out["lines"] = spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int")
    if products is not None:
        out["products"] = spark.createDataFrame(products, "product_id bigint, product_name string, "
                                                          "category string, price decimal(10,2)")
    if reviews is not None:
        out["reviews"] = spark.createDataFrame(reviews, "review_id bigint, order_id bigint, product_id bigint, "
                                                        "rating tinyint, review_text string, review_date date")
    return out


D = dt.date(2020, 1, 1)


def test_namesakes_merge_and_cancelled_orders_count(spark):
    f = _frames(spark,
                orders=[(1, 1, D, Decimal("10.00"), "delivered"), (2, 2, D, Decimal("20.00"), "cancelled"),
                        (3, None, D, Decimal("5.00"), "delivered"), (4, 9, D, Decimal("7.00"), "delivered")],
                shoppers=[(1, "Zoe", None, None, D, D, None), (2, "Zoe", None, None, D, D, None)])
    rows = sales.revenue_per_customer(f["orders"], f["shoppers"]).collect()
    assert [(r.customer_name, r.total_revenue) for r in rows] == [("Zoe", Decimal("30.00"))]


def test_case_and_accents_stay_apart_by_default(spark):
    f = _frames(spark,
                orders=[(1, 1, D, Decimal("1.00"), "x"), (2, 2, D, Decimal("2.00"), "x"), (3, 3, D, Decimal("4.00"), "x")],
                shoppers=[(1, "Zoe", None, None, D, D, None), (2, "ZOE", None, None, D, D, None),
                          (3, "zoë", None, None, D, D, None)])
    assert sales.revenue_per_customer(f["orders"], f["shoppers"]).count() == 3


def test_order_total_counts_once_per_line(spark):
    f = _frames(spark,
                orders=[(1, 1, D, Decimal("100.00"), "x"), (2, 1, D, Decimal("40.00"), "x")],
                lines=[(1, 1, 1), (1, 2, 5), (2, 1, 1)],
                products=[(1, "a", "Toys", Decimal("1.00")), (2, "b", "Toys", Decimal("1.00"))])
    rows = sales.avg_order_value_by_category(f["orders"], f["lines"], f["products"]).collect()
    assert [(r.product_category, r.avg_order_value) for r in rows] == [("Toys", Decimal("80.00"))]


def test_means_round_half_away_from_zero(spark):
    f = _frames(spark,
                orders=[(1, 1, D, Decimal("1.00"), "x"), (2, 1, D, Decimal("1.01"), "x")],
                lines=[(1, 1, 1), (2, 1, 1)],
                products=[(1, "a", "Toys", Decimal("1.00")), (2, "b", "Games", Decimal("1.00"))],
                reviews=[(i, 1, 1, r, "t", D) for i, r in enumerate([4, 4, 4, 5])]
                + [(9, 1, 2, None, "t", D)])
    rows = sales.avg_order_value_by_category(f["orders"], f["lines"], f["products"]).collect()
    assert rows[0].avg_order_value == Decimal("1.01")
    ratings = {r.product: r.average_rating for r in
               sales.avg_rating_per_product(f["products"], f["reviews"]).collect()}
    assert ratings == {"a": Decimal("4.3"), "b": None}


def test_negative_mean_rounds_away_from_zero(spark):
    f = _frames(spark,
                orders=[(1, 1, D, Decimal("-1.00"), "x"), (2, 1, D, Decimal("-1.01"), "x")],
                lines=[(1, 1, 1), (2, 1, 1)],
                products=[(1, "a", "Toys", Decimal("1.00"))])
    rows = sales.avg_order_value_by_category(f["orders"], f["lines"], f["products"]).collect()
    assert rows[0].avg_order_value == Decimal("-1.01")


def test_leap_day_age(spark):
    f = _frames(spark, orders=[],
                shoppers=[(1, "a", None, "X", D, dt.date(2000, 2, 29), None)])
    on_28 = sales.orders_by_demographics(f["shoppers"], f["orders"], "2001-02-28").collect()
    on_1 = sales.orders_by_demographics(f["shoppers"], f["orders"], "2001-03-01").collect()
    assert (on_28[0].customer_age, on_28[0].total_orders) == (0, 0)
    assert on_1[0].customer_age == 1


def test_upsell_ties_break_on_name_and_unknown_customers_group(spark):
    shoppers = [(i, f"n{i}", None, None, D, D, None) for i in range(6, 0, -1)]
    orders = [(i, i, D, Decimal("1.00"), "x") for i in range(1, 7)]
    orders += [(100 + i, None, D, Decimal("9.00"), "x") for i in range(3)]
    f = _frames(spark, orders=orders, shoppers=shoppers)
    rows = sales.upsell_candidates(f["orders"], f["shoppers"], "2025-01-01").collect()
    assert [r.customer_name for r in rows] == [None, "n1", "n2", "n3", "n4"]
    assert rows[0].total_orders == 3 and rows[0].tenure_years is None


def test_segmentation_zero_spend_and_no_purchases(spark):
    f = _frames(spark,
                orders=[(None, 1, D, None, "x"), (5, 2, D, None, "x")],
                shoppers=[(1, "a", None, None, D, D, None), (2, "b", None, None, D, D, None)])
    rows = {r.customer_name: r for r in sales.customer_segmentation(f["orders"], f["shoppers"]).collect()}
    assert rows["a"].total_spend == Decimal("0.00") and rows["a"].avg_order_value is None
    assert rows["b"].purchase_frequency == 1 and rows["b"].avg_order_value == 0.0


def test_revenue_routine_binds_the_name(spark, sf001):
    # A name with a quote would break spliced SQL; bound parameters take it as data.
    assert reports.revenue_for_customer(spark, sf001, "O'Brien' OR '1'='1").count() == 0
    assert reports.revenue_for_customer(spark, sf001, None).count() == 0


def test_case_insensitive_revenue_is_stable_under_case_and_accents(spark, sf001):
    name = reports.shopper_name(spark, sf001, 100017)
    a = reports.revenue_for_customer_ci(spark, sf001, name).collect()
    b = reports.revenue_for_customer_ci(spark, sf001, name.upper()).collect()
    assert len(a) == 1 and a[0].customer_name == name
    assert a[0].total_revenue == b[0].total_revenue
    exact = reports.revenue_for_customer(spark, sf001, name).collect()
    assert a[0].total_revenue >= exact[0].total_revenue


def test_fold_name():
    assert reports.fold_name("ZOË") == reports.fold_name("zoe") == "zoe"
    assert reports.fold_name("Zoe ") != reports.fold_name("zoe")


def test_routine_default_date_runs(spark, sf0001):
    assert reports.orders_by_demographics_routine(spark, sf0001).count() > 0


def test_name_filter_reaches_the_scan(spark, sf001):
    plan = reports.revenue_for_customer(spark, sf001, "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "name" in plan


def test_case_insensitive_match_covers_ascii_and_accented_names(spark, tmp_path):
    # Made-up shoppers: variants of one name in case and accents, one with a
    # doubled space (a different name), and one spelled with a combining mark.
    shoppers = [(1, "Zoë Ann"), (2, "ZOE ANN"), (3, "zoe ann"), (4, "Zoe  Ann"), (5, "Zoë ANN"), (6, "Bob")]
    spark.createDataFrame([(i, n, None, None, D, D, None) for i, n in shoppers],
                          "customer_id bigint, name string, email string, location string, signup_date date, "
                          "birthdate date, contact string").write.parquet(str(tmp_path / "shoppers.parquet"))
    spark.createDataFrame([(i, i, D, Decimal(f"{i}.00"), "x") for i in range(1, 7)],
                          "order_id bigint, customer_id bigint, order_date date, total_amount decimal(10,2), "
                          "status string").write.parquet(str(tmp_path / "order_headers.parquet"))
    for name in ("zoe ann", "ZOË ANN", "Zoë Ann"):
        rows = reports.revenue_for_customer_ci(spark, str(tmp_path), name).collect()
        assert [(r.customer_name, r.total_revenue) for r in rows] == [(name, Decimal("11.00"))]
    assert reports.revenue_for_customer_ci(spark, str(tmp_path), "nobody").count() == 0


@pytest.mark.parametrize("birth,as_of,years", [
    ("2000-02-29", "2001-02-28", 0), ("2000-02-29", "2001-03-01", 1), ("2000-02-29", "2004-02-29", 4),
    ("2001-03-01", "2000-02-29", -1), ("2030-06-15", "2025-01-01", -5), ("2030-01-01", "2025-01-01", -5),
    ("1990-01-01", "2025-01-01", 35), ("1990-01-02", "2025-01-01", 34), ("2025-01-01", "2025-01-01", 0)])
def test_whole_years(spark, birth, as_of, years):
    from orderlake.functions.dates import whole_years_between
    row = spark.sql(f"SELECT DATE'{birth}' AS b, DATE'{as_of}' AS a").select(
        whole_years_between(F.col("b"), F.col("a")).alias("y"),
        F.timestamp_diff("YEAR", F.col("b"), F.col("a")).alias("spark")).first()
    assert row.y == years == row.spark
