"""All data behind the two dashboard pages, as one tidy DataFrame per page.

Each page is the union of its sections: ``section`` names the chart or tile
group, ``position`` orders rows within it, and ``record`` is the row as JSON.
The sections share one model graph, so the marts they read are planned once
and their shuffles reused across sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.operators import reports as R
from martcraft.operators.joins import union_all
from martcraft.plans.model import MartSet


def _section(name: str, df: DataFrame, order: list) -> DataFrame:
    # Sections are small aggregates (tiles, months, bins, states), so one window
    # partition per section is a handful of rows.
    pos = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)) if order else F.lit(1)
    return df.select(
        F.lit(name).alias("section"),
        pos.cast("int").alias("position"),
        F.to_json(F.struct(*df.columns)).alias("record"),
    )


def executive_overview_page(models: MartSet, top_categories_limit: int = 10, states_shown: int = 15) -> DataFrame:
    """KPI tiles, monthly revenue, top categories, orders by state and the leader's share."""
    states = R.state_orders(models.fct_orders, models.dim_customers)
    return union_all([
        _section("kpis", R.executive_kpis(models.fct_orders), []),
        _section("monthly_revenue", R.monthly_revenue(models.fct_orders), ["month"]),
        _section(
            "top_categories",
            R.top_categories(models.fct_order_items, models.dim_products, top_categories_limit),
            [F.col("revenue").desc(), "product_category", "category_group"],
        ),
        _section(
            "state_orders",
            states.limit(states_shown),
            [F.col("orders").desc(), "customer_state"],
        ),
        _section("top_state_share", R.top_state_share(states), []),
    ])


def delivery_operations_page(models: MartSet) -> DataFrame:
    """KPI tiles, delivery histogram and tail, state performance, lateness bands and
    the worst sellers."""
    d = models.delivered_orders
    return union_all([
        _section("kpis", R.delivery_kpis(d), []),
        _section("histogram", R.delivery_histogram(d), ["bin_start"]),
        _section("tail", R.delivery_tail(d), []),
        _section(
            "state_performance",
            R.state_delivery_performance(d),
            [F.col("orders").desc(), "customer_state"],
        ),
        _section("late_buckets", R.late_buckets(d), ["bucket_order"]),
        _section(
            "worst_sellers",
            R.worst_sellers(models.fct_order_items, d, keep_rate=True),
            ["on_time_rate", "seller_id"],
        ),
    ])
