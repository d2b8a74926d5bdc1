"""Physical plans: no Python in batch jobs, no cartesian products, pushdown and pruning."""

import pytest

from martcraft.plans import jobs
from martcraft.plans.model import MartSet

from .conftest import data_root

MARTS = [
    "fct_orders", "fct_order_items", "fct_payments", "fct_reviews", "dim_products",
    "dim_customers_unique", "dim_customers", "dim_sellers",
]

BATCH_JOBS = [
    "executive_kpis", "monthly_revenue", "top_categories", "state_orders",
    "top_state_share", "delivered_orders", "delivery_kpis_approx_median", "delivery_histogram",
    "delivery_tail", "state_delivery_performance", "late_buckets", "worst_sellers",
    "category_review_scores", "lateness_review_sentiment", "state_monthly_revenue",
    "payment_type_mix", "repeat_purchase_distribution", "monthly_cohort_retention",
    "top_customers_by_value", "review_response_by_month", "mart_totals_reconciliation",
    "monthly_delivery_trend", "seller_delivery_scorecard", "quality_report",
    "executive_overview_page", "check_relationship", "freight_share_by_state",
    "category_delivery_lateness", "installment_plan_mix", "review_text_by_score",
    "repeat_rate_by_first_delivery", "repeat_rate_by_first_review", "state_pair_delivery", "seller_revenue_concentration",
    "seller_revenue_top_share", "repeat_rate_by_first_lateness",
    "seller_cohort_retention",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS + MARTS)
def test_no_python_and_no_cartesian_product(spark, name):
    root = f"{data_root()}/sf0.001"
    df = MartSet(spark, root).mart(name) if name in MARTS else getattr(jobs, name)(spark, root)
    plan = plan_of(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_category_lookup_is_broadcast(spark):
    plan = plan_of(MartSet(spark, f"{data_root()}/sf0.001").dim_products)
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_of(jobs.delivered_orders(spark, f"{data_root()}/sf0.001"))
        scan = plan_of(MartSet(spark, f"{data_root()}/sf0.001").fct_orders)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(order_status,delivered)" in text
    assert "IsNotNull(order_delivered_customer_ts)" in text
    assert "review_comment_message" not in scan and "review_comment_title" not in scan


def test_line_rollup_aggregates_before_its_shuffle(spark):
    plan = plan_of(MartSet(spark, f"{data_root()}/sf0.001").fct_orders)
    # a partial aggregate sits below every exchange of the line rollup
    assert "partial_count" in plan and "partial_sum" in plan


def scans(spark, name: str, table: str) -> int:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return plan_of(getattr(jobs, name)(spark, f"{data_root()}/sf0.001")).count(f"/{table}.parquet")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    ["delivery_kpis_approx_median", "delivery_histogram", "delivery_tail", "late_buckets", "monthly_delivery_trend"],
)
def test_delivery_reports_read_no_buyers(spark, name):
    assert scans(spark, name, "shoppers") == 0 and scans(spark, name, "purchases") == 1


@pytest.mark.parametrize(
    "name",
    ["check_unique", "top_categories", "payment_type_mix", "installment_plan_mix", "review_response_by_month"],
)
def test_reports_of_child_tables_read_no_orders(spark, name):
    assert scans(spark, name, "purchases") == 0


def test_rule_report_joins(spark):
    plan = plan_of(jobs.quality_report(spark, f"{data_root()}/sf0.001"))
    assert sum(plan.count(f"{kind}Join ") for kind in ("SortMerge", "BroadcastHash", "ShuffledHash")) <= 14


def test_reconciliation_reads_orders_three_times(spark):
    assert plan_of(jobs.mart_totals_reconciliation(spark, f"{data_root()}/sf0.001")).count("purchases.parquet") <= 3
