"""Sketch-based figures stay within their stated error against brute-force values."""

import pytest
from pyspark.sql import functions as F

from martcraft.plans import jobs

from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_within_five_percent(spark, folder):
    root = f"{data_root()}/{folder}"
    approx = jobs.executive_kpis_approx_customers(spark, root).first().asDict()
    exact = jobs.executive_kpis(spark, root).first().asDict()
    assert abs(approx["total_customers"] - exact["total_customers"]) <= 0.05 * exact["total_customers"]
    for k in ("total_orders", "total_revenue"):
        assert approx[k] == exact[k]
    for k in ("avg_order_value", "on_time_rate", "avg_days_to_delivery", "avg_review_score"):
        assert approx[k] == pytest.approx(exact[k], rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_error_within_one_percent(spark, folder):
    root = f"{data_root()}/{folder}"
    approx = jobs.delivery_kpis_approx_median(spark, root).first().asDict()
    days = jobs.delivered_orders(spark, root).select("days_to_delivery").where(F.col("days_to_delivery").isNotNull())
    n = days.count()
    m = approx["median_days"]
    counts = days.agg(
        F.count_if(F.col("days_to_delivery") < m).alias("below"),
        F.count_if(F.col("days_to_delivery") > m).alias("above"),
        F.count_if(F.col("days_to_delivery") == m).alias("equal"),
    ).first()
    assert counts["equal"] >= 1  # an actual value of the column
    assert counts["below"] <= 0.51 * n and counts["above"] <= 0.51 * n
    exact = jobs.delivery_kpis(spark, root).first().asDict()
    for k in ("delivered_orders", "late_orders"):
        assert approx[k] == exact[k]
