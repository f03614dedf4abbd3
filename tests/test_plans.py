"""Physical-plan properties that matter at scale."""

from __future__ import annotations
from orderlake.plans import quality, reports
from orderlake.sources.raw import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_report_is_a_single_top_k_step(spark, sf001):
    plan = reports.upsell_candidates(spark, sf001, "2025-01-01")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_reports_aggregate_before_joining_and_stay_in_the_jvm(spark, sf001):
    for df in (reports.revenue_per_customer(spark, sf001), reports.avg_order_value_by_category(spark, sf001),
               reports.orders_by_demographics(spark, sf001, "2025-01-01"),
               reports.avg_rating_per_product(spark, sf001), reports.customer_segmentation(spark, sf001)):
        plan = _plan(df)
        _no_python(plan)
        assert "partial_" in plan


def test_orders_are_read_with_only_the_needed_columns(spark, sf001):
    plan = _plan(reports.revenue_per_customer(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,total_amount:decimal(10,2)>" in plan


def test_quality_checks_push_filters(spark, sf001):
    plan = _plan(quality.foreign_key_orphans(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_null_keys_are_salted_into_the_join_keys(spark, sf001):
    from orderlake.operators import loads
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = loads.tag_orders(read_table(spark, sf001, "order_headers"), read_table(spark, sf001, "shoppers"))
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("_salt" in line for line in joins)
    assert plan.count("FileScan parquet [order_id") == 1


def test_revenue_of_one_customer_sums_only_their_orders(spark, sf001):
    name = reports.shopper_name(spark, sf001, 100017)
    plan = _plan(reports.revenue_for_customer(spark, sf001, name))
    assert "keys=[customer_id" not in plan and plan.index("partial_sum") < plan.index("Join")
    assert f"EqualTo(name,{name})" in plan


def test_texts_are_shuffled_only_for_repeated_rows(spark, sf001):
    from orderlake.operators.quality import repeated_rows
    plan = _plan(repeated_rows(read_table(spark, sf001, "product_reviews")))
    texts = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "review_text" in line]
    assert plan.count("LeftSemi") >= 1 and texts  # whole rows move only above the semi-join with repeated digests
    assert plan.index("hashpartitioning(review_id") < plan.index("LeftSemi")
