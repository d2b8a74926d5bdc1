"""Runnable jobs: each takes a session and a landing folder of raw tables.

A landing folder holds one Parquet table (file or folder) per raw table:
``shoppers``, ``merchants``, ``product_catalog``, ``purchases``, ``order_lines``,
``order_payments``, ``order_reviews`` and ``category_lookup``.  Each job returns
a DataFrame; nothing is collected here except the few scalars that the exact
median and the stores need.  Jobs that store tables put them in the session's
warehouse folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from martcraft.operators import analytics as A
from martcraft.operators import buyers, drivers, forecasts, marketing, search, settlement, timelines
from martcraft.operators import marts as M
from martcraft.operators import quality as Q
from martcraft.operators import reports as R
from martcraft.plans import build as B
from martcraft.plans import clean
from martcraft.plans import pages as P
from martcraft.plans.model import MartSet
from martcraft.session import warehouse_root
from martcraft.sources.storage import materialize
from martcraft.sources.storage import sql_query as run_sql


def _m(spark: SparkSession, root: str) -> MartSet:
    return MartSet(spark, root)


# staging
def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Buyer records, typed: two ids, zip prefix as text, city, state; values unchanged."""
    return _m(spark, root).customers


def stage_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers, typed: id, zip prefix as text, city, state; values unchanged."""
    return _m(spark, root).sellers


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Products, typed: id, raw category as given, seven integer attributes."""
    return _m(spark, root).products


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders, typed: two ids, status and five timestamps without time zone."""
    return _m(spark, root).orders


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, typed: ids, line number, shipping deadline, price and freight as money."""
    return _m(spark, root).order_items


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments, typed: order, sequence, type, installments and value."""
    return _m(spark, root).payments


def stage_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, typed: two ids, score, title and two timestamps (no message)."""
    return _m(spark, root).reviews


# marts: each job refreshes its stored table and returns the stored rows
def _store(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return materialize(df, name, B.default_location(spark))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension at per-order grain, not de-duplicated; stored as a table."""
    return _store(spark, "dim_customers", _m(spark, root).dim_customers)


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension: one row per seller; stored as a table."""
    return _store(spark, "dim_sellers", _m(spark, root).dim_sellers)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with clean category name and group, and volume; stored as a table."""
    return _store(spark, "dim_products", _m(spark, root).dim_products)


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact: one row per order with line, payment and review rollups and timings;
    stored as a table."""
    return _store(spark, "fct_orders", _m(spark, root).fct_orders_to_store)


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact: one row per line with key, order context and line total; stored."""
    return _store(spark, "fct_order_items", _m(spark, root).fct_order_items)


def fct_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact: one row per payment with key, order context and installment flag; stored."""
    return _store(spark, "fct_payments", _m(spark, root).fct_payments)


def fct_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review fact: one row per review and order with sentiment and response timings; stored."""
    return _store(spark, "fct_reviews", _m(spark, root).fct_reviews)


def dim_customers_unique(spark: SparkSession, root: str) -> DataFrame:
    """Person dimension: lifetime orders and value, activity span, latest location.

    Stores ``dim_customers`` and ``fct_orders`` first (side by side) and builds
    from the stored tables, then stores the result.
    """
    m = _m(spark, root)
    inputs = {"dim_customers": m.dim_customers, "fct_orders": m.fct_orders_to_store}
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = {name: pool.submit(_store, spark, name, df) for name, df in inputs.items()}
        customers, orders = futures["dim_customers"].result(), futures["fct_orders"].result()
    return _store(spark, "dim_customers_unique", M.dim_customers_unique(customers, orders))


# executive overview
def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over delivered orders, for the executive page's tiles."""
    return R.executive_kpis(_m(spark, root).fct_orders)


def executive_kpis_approx_customers(spark: SparkSession, root: str) -> DataFrame:
    """The executive figures with a sketch-based distinct buyer count."""
    return R.executive_kpis_approx_customers(_m(spark, root).fct_orders)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and payment revenue per purchase month, canceled orders excluded."""
    return R.monthly_revenue(_m(spark, root).fct_orders)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the most line revenue, all statuses."""
    m = _m(spark, root)
    return R.top_categories(m.order_lines, m.dim_products, limit=10)


def state_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders and payment revenue per customer state, busiest first."""
    m = _m(spark, root)
    return R.state_orders(m.fct_orders, m.dim_customers)


def top_state_share(spark: SparkSession, root: str) -> DataFrame:
    """The busiest state and its share of all orders with a known state."""
    m = _m(spark, root)
    return R.top_state_share(R.state_orders(m.fct_orders, m.dim_customers))


# delivery operations
def delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders with a delivery time and on-time flag, plus buyer state."""
    return _m(spark, root).delivered_orders


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Delivery headline figures with the exact median of delivery days."""
    return R.delivery_kpis(_m(spark, root).deliveries)


def delivery_kpis_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Delivery headline figures with a sketch median (single pass)."""
    return R.delivery_kpis_approx_median(_m(spark, root).deliveries)


def delivery_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per one-day bin of delivery time, up to 60 days."""
    return R.delivery_histogram(_m(spark, root).deliveries, max_days=60, bins=60)


def delivery_tail(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders that took more than 60 days, count and share."""
    return R.delivery_tail(_m(spark, root).deliveries, max_days=60)


def state_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate and mean days for the 15 busiest customer states."""
    return R.state_delivery_performance(_m(spark, root).delivered_orders, limit=15)


def late_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders in six lateness bands against the estimate, with shares."""
    return R.late_buckets(_m(spark, root).deliveries)


def worst_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The 15 sellers (50+ delivered orders) with the lowest line-weighted on-time rate."""
    m = _m(spark, root)
    return R.worst_sellers(m.order_lines, m.deliveries, min_orders=50, limit=15)


# pages
def executive_overview_page(spark: SparkSession, root: str) -> DataFrame:
    """Every section of the executive overview page as one tidy table."""
    return P.executive_overview_page(_m(spark, root))


def delivery_operations_page(spark: SparkSession, root: str) -> DataFrame:
    """Every section of the delivery operations page as one tidy table."""
    return P.delivery_operations_page(_m(spark, root))


# further analyses
def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean order review score per category, each order counted once per category."""
    m = _m(spark, root)
    return A.category_review_scores(m.order_lines, m.dim_products, m.fct_orders)


def lateness_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Review counts per lateness band and sentiment: does lateness sour reviews?"""
    m = _m(spark, root)
    return A.lateness_review_sentiment(m.order_reviews, m.deliveries)


def state_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Non-canceled orders and payment revenue per purchase month and state."""
    m = _m(spark, root)
    return A.state_monthly_revenue(m.fct_orders, m.dim_customers)


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payment method mix: counts, orders, value and share, installment use."""
    return A.payment_type_mix(_m(spark, root).order_payments)


def repeat_purchase_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many people placed one, two, three or more orders."""
    return A.repeat_purchase_distribution(_m(spark, root).dim_customers_unique)


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """People by first purchase month and how many order in each later month."""
    m = _m(spark, root)
    return A.monthly_cohort_retention(m.dim_customers, m.fct_orders)


def top_customers_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The 100 people with the highest lifetime payment total."""
    return A.top_customers_by_value(_m(spark, root).dim_customers_unique, limit=100)


def review_response_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per review month: volume, titled share, response hours, negative share."""
    return A.review_response_by_month(_m(spark, root).order_reviews)


def mart_totals_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Checks that order rollups agree with the line and payment facts."""
    m = _m(spark, root)
    return A.mart_totals_reconciliation(m.fct_orders, m.order_lines, m.order_payments, m.orders)


def monthly_delivery_trend(spark: SparkSession, root: str) -> DataFrame:
    """Delivery volume, on-time rate, mean days and late orders per purchase month."""
    return A.monthly_delivery_trend(_m(spark, root).deliveries)


def seller_delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Line-weighted delivery performance for every seller with deliveries."""
    m = _m(spark, root)
    return A.seller_delivery_scorecard(m.order_lines, m.deliveries, m.dim_sellers)


def freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Freight against line value per purchase month and customer state."""
    m = _m(spark, root)
    return A.freight_share_by_state(m.fct_order_items, m.dim_customers)


def category_delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Line-weighted on-time rate and lateness per category group."""
    m = _m(spark, root)
    return A.category_delivery_lateness(m.order_lines, m.deliveries, m.dim_products)


def installment_plan_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments, orders and value per installment count."""
    return A.installment_plan_mix(_m(spark, root).order_payments)


def review_text_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Message presence and mean length in characters and words per review score."""
    return A.review_text_by_score(_m(spark, root).raw("order_reviews"))


def repeat_rate_by_first_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Share of people who order again, by how their first order was delivered."""
    m = _m(spark, root)
    return A.repeat_rate_by_first_delivery(m.dim_customers, m.fct_orders)


def repeat_rate_by_first_review(spark: SparkSession, root: str) -> DataFrame:
    """Share of people who order again, by the sentiment of their first order's review."""
    m = _m(spark, root)
    return A.repeat_rate_by_first_review(m.dim_customers, m.fct_orders)


def state_pair_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Line-weighted delivery days and on-time rate per seller and buyer state."""
    m = _m(spark, root)
    return A.state_pair_delivery(m.order_lines, m.delivered_orders, m.dim_sellers)


def seller_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: sellers, revenue, Herfindahl index and the top seller's share."""
    return A.seller_revenue_concentration(_m(spark, root).fct_order_items)


def seller_revenue_top_share(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: the revenue share of the top 1%, 10% and 50% of sellers."""
    return A.seller_revenue_top_share(_m(spark, root).fct_order_items)


def repeat_rate_by_first_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Share of people who order again, by the lateness band of their first order."""
    m = _m(spark, root)
    return A.repeat_rate_by_first_lateness(m.dim_customers, m.fct_orders)


def seller_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Sellers by first month with a sale, and how many sell again in each later month."""
    return A.seller_cohort_retention(_m(spark, root).fct_order_items)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every person scored from 1 to 5 on recency, frequency and value of their orders."""
    return marketing.customer_rfm_scores(_m(spark, root).dim_customers_unique)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance."""
    return marketing.products_bought_together(_m(spark, root).order_items)


def fair_seller_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All sellers by on-time rate, small ones drawn towards the overall rate."""
    return marketing.fair_seller_ranking(seller_delivery_scorecard(spark, root))


def unusual_category_months(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a category sold unusually much or little, given its trend and season."""
    m = _m(spark, root)
    return marketing.unusual_category_months(m.orders, m.order_items, m.dim_products)


def review_score_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much lateness, delivery time, order size and freight each move the review score."""
    return drivers.review_score_drivers(_m(spark, root).deliveries)


def seller_settlement(spark: SparkSession, root: str) -> DataFrame:
    """What each seller is due per purchase month, from stored splits of every delivered order."""
    m = _m(spark, root)
    splits = _store(spark, "order_splits", settlement.order_splits(m.orders, m.order_items, m.payments))
    return settlement.seller_settlement(splits)


SEARCHES = ("produto quebrado", "não recebi", "nota fiscal")


def review_search(spark: SparkSession, root: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Reviews that match each search, by relevance, from a word index stored for the purpose."""
    path = f"{warehouse_root(spark)}/martcraft/review_index/{uuid.uuid4().hex}"
    search.store_review_index(_m(spark, root).raw("order_reviews"), path)
    return search.search_reviews(spark, path, searches)


# changes over time
def active_buyers_by_span(spark: SparkSession, root: str, spans: tuple[int, ...] = (1, 7, 30, 90, 365)) -> DataFrame:
    """Different people who bought in the days up to each day, from stored daily summaries."""
    m = _m(spark, root)
    daily = _store(spark, "daily_buyers", buyers.daily_buyers(m.dim_customers, m.orders))
    return buyers.active_buyers_by_span(daily, spans)


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each order of the last two to three months is to arrive after its estimate."""
    m = _m(spark, root)
    return forecasts.late_delivery_risk(m.orders, m.order_items, m.customers, m.sellers)


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each category sell in each of the last four weeks, as forecast before them."""
    m = _m(spark, root)
    return forecasts.category_demand_forecast(m.orders, m.order_items, m.dim_products)


def reorder_waiting_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of people who haven't ordered again, by days since their first, second, ... order."""
    m = _m(spark, root)
    return timelines.reorder_waiting_curve(m.dim_customers, m.orders)


def orders_under_way(spark: SparkSession, root: str) -> DataFrame:
    """How many orders are under way at every moment, from purchase to delivery."""
    return timelines.orders_under_way(_m(spark, root).orders)


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """The price of every sale against the same product's previous sale."""
    m = _m(spark, root)
    return timelines.product_price_changes(m.orders, m.order_items)


def person_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Where each person's orders went, from when to when."""
    m = _m(spark, root)
    return timelines.person_location_history(m.dim_customers, m.orders)


# data checks
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose status is missing."""
    return Q.check_not_null(_m(spark, root).orders, "order_status")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order-line keys present more than once."""
    return Q.check_unique(_m(spark, root).order_lines.select("order_item_key"), "order_item_key")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose product is not in the catalog."""
    m = _m(spark, root)
    return Q.check_relationship(m.order_items, "product_id", m.products, "product_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Review scores outside 1-5."""
    return Q.check_accepted_values(_m(spark, root).reviews, "review_score", [1, 2, 3, 4, 5])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 42 mart and lookup rules, one row each with failures and pass flag."""
    m = _m(spark, root)
    # The rules look at no order context, so lines, payments and reviews are taken without it.
    own = {"fct_order_items": m.order_lines, "fct_payments": m.order_payments, "fct_reviews": m.order_reviews}
    return Q.quality_report({**m.marts(), **own, "category_lookup": m.category_lookup}, Q.MART_RULES)


# storing and serving
def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh: store lookup and marts, run the 42 rules, report per table."""
    return B.build_marts(spark, root)


def build_clean_marts(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh without repeated and faulty rows, which are set aside; row counts per raw table."""
    return clean.build_clean_marts(_m(spark, root))


def run_models(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the eight marts without rules; rows per mart."""
    return B.run_models(spark, root)


def test_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the marts, then run all 46 rules including the example models'."""
    return B.test_marts(spark, root)


def store_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Store the category lookup as a table and read it back."""
    return B.store_category_lookup(spark, _m(spark, root).category_lookup)


def snapshot_marts(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored marts and write zstd level 9 Parquet snapshots, which replace earlier ones for readers.

    ``storage.latest_snapshots`` of the warehouse's folder ``martcraft_snapshots`` gives the last run's.
    """
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    return B.snapshot_stored_marts(spark, root, f"{warehouse_root(spark)}/martcraft_snapshots/{run}")


REVENUE_BY_GROUP_SQL = """
select p.category_group,
       count(distinct i.order_id) as orders,
       sum(i.item_total)          as revenue
from fct_order_items i
join dim_products p on i.product_id = p.product_id
group by p.category_group
order by revenue desc, p.category_group
"""


def sql_query(spark: SparkSession, root: str, sql: str = REVENUE_BY_GROUP_SQL) -> DataFrame:
    """Caller SQL over the eight marts by bare name (default: line revenue per group)."""
    return run_sql(spark, sql, _m(spark, root).marts())
