"""Marts and reports on the hand-worked example."""

import datetime as dt

import pytest

from martcraft.operators import analytics as A
from martcraft.operators import quality as Q
from martcraft.operators import reports as R

from .worked_example import D, models


@pytest.fixture(scope="module")
def m(spark):
    return models(spark)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def approx(x, y, tol=1e-6):
    return x is not None and abs(x - y) < tol


def test_dim_products_maps_category_exactly(m):
    p = by_key(m.dim_products, "product_id")
    assert (p["p1"]["product_category"], p["p1"]["category_group"]) == ("Hand Tools", "Workshop")
    assert (p["p2"]["product_category"], p["p2"]["category_group"]) == ("Unknown", "Unknown")
    assert (p["p3"]["product_category"], p["p3"]["category_group"]) == ("Unknown", "Unknown")
    assert p["p1"]["product_volume_cm3"] == 1000
    assert p["p3"]["product_volume_cm3"] is None
    assert p["p3"]["product_category_raw"] == "Tools"


def test_fct_orders_rollups_and_timings(m):
    o = by_key(m.fct_orders, "order_id")
    o1 = o["o1"]
    assert approx(o1["hours_to_approval"], 1.5)
    assert approx(o1["days_to_delivery"], 10.0)
    assert approx(o1["days_late_vs_estimate"], 0.0)
    assert o1["delivered_on_time"] is True
    assert (o1["item_count"], o1["distinct_product_count"], o1["distinct_seller_count"]) == (2, 1, 1)
    assert o1["items_subtotal"] == D(20) and o1["freight_total"] == D(2)
    assert o1["payment_count"] == 2 and o1["payment_total"] == D(22) and o1["max_installments"] == 3
    assert approx(o1["avg_review_score"], 3.5)
    assert o1["latest_review_score"] == 5  # the maximum, despite the name
    assert o1["review_count"] == 2
    assert approx(o["o2"]["days_to_delivery"], 13.0) and approx(o["o2"]["days_late_vs_estimate"], 3.0)
    assert o["o2"]["delivered_on_time"] is False
    assert approx(o["o3"]["days_to_delivery"], 70.5)
    assert o["o3"]["days_late_vs_estimate"] is None
    assert o["o3"]["delivered_on_time"] is False  # missing estimate: false, not NULL
    o5 = o["o5"]
    assert (o5["item_count"], o5["payment_count"], o5["review_count"]) == (0, 0, 0)
    assert o5["items_subtotal"] is None and o5["payment_total"] is None
    assert o5["avg_review_score"] is None and o5["delivered_on_time"] is None


def test_line_payment_review_facts(m):
    items = by_key(m.fct_order_items, "order_item_key")
    assert items["o1-1"]["item_total"] == D(11)
    assert items["o3-1"]["item_total"] is None
    pays = by_key(m.fct_payments, "payment_key")
    assert [k for k, v in pays.items() if v["is_installment_plan"]] == ["o1-1"]
    assert pays["o2-1"]["is_installment_plan"] is False
    rev = by_key(m.fct_reviews, "review_id")
    assert (rev["r1"]["review_sentiment"], rev["r1"]["has_comment_title"]) == ("positive", True)
    assert approx(rev["r1"]["hours_to_response"], 6.0) and approx(rev["r1"]["days_after_delivery"], 1.0)
    assert (rev["r2"]["review_sentiment"], rev["r2"]["has_comment_title"]) == ("negative", False)
    assert rev["r2"]["hours_to_response"] is None and approx(rev["r2"]["days_after_delivery"], 4.0)
    assert (rev["r3"]["review_sentiment"], rev["r3"]["has_comment_title"]) == ("neutral", False)
    assert approx(rev["r3"]["hours_to_response"], 24.0) and approx(rev["r3"]["days_after_delivery"], -2.0)


def test_dim_customers_unique(m):
    p = by_key(m.dim_customers_unique, "customer_unique_id")
    u1 = p["u1"]
    assert u1["total_orders"] == 3 and approx(u1["days_active"], 9.0)
    assert u1["lifetime_payment_total"] == D(55)
    assert u1["latest_customer_state"] == "BB"  # NULL purchase times sort last
    assert u1["distinct_states_ordered_from"] == 2
    assert p["u2"]["distinct_states_ordered_from"] == 0
    u3 = p["u3"]
    assert u3["canceled_orders"] == 1 and approx(u3["days_active"], 27.0)
    assert u3["lifetime_payment_total"] == D(55)
    assert u3["latest_customer_state"] is None  # the latest order's value, even NULL


def test_executive_reports(m):
    k = R.executive_kpis(m.fct_orders).first().asDict()
    assert (k["total_orders"], k["total_customers"], k["total_revenue"]) == (4, 4, D(95))
    assert approx(k["avg_order_value"], 31.666667) and approx(k["on_time_rate"], 1 / 3)
    assert approx(k["avg_days_to_delivery"], 31.166667) and approx(k["avg_review_score"], 3.25)
    monthly = [tuple(r) for r in R.monthly_revenue(m.fct_orders).collect()]
    assert monthly == [
        (dt.date(2018, 1, 1), 2, D(55)),
        (dt.date(2018, 3, 1), 1, D(40)),
        (dt.date(2018, 4, 1), 1, D(0)),
    ]
    cats = [tuple(r) for r in R.top_categories(m.fct_order_items, m.dim_products).collect()]
    assert cats == [("Hand Tools", "Workshop", 2, D(77)), ("Unknown", "Unknown", 2, D(33))]
    states = R.state_orders(m.fct_orders, m.dim_customers)
    assert [tuple(r) for r in states.collect()] == [("AA", 3, D(77)), ("BB", 1, D(33))]
    share = R.top_state_share(states).first()
    assert share["customer_state"] == "AA" and approx(share["share_pct"], 75.0)


def test_delivery_reports(m):
    d = m.delivered_orders
    assert sorted(r["order_id"] for r in d.collect()) == ["o1", "o2", "o3"]
    k = R.delivery_kpis(d).first().asDict()
    assert k["delivered_orders"] == 3 and approx(k["on_time_rate"], 1 / 3)
    assert approx(k["avg_days"], 31.166667) and approx(k["median_days"], 13.0)
    assert k["late_orders"] == 1 and approx(k["late_pct"], 33.333333)
    assert approx(k["avg_days_late"], 3.0) and approx(k["avg_hours_to_approval"], 1.0)
    hist = [tuple(r) for r in R.delivery_histogram(d).collect()]
    assert hist == [(10.0, 11.0, 1), (13.0, 14.0, 1)]
    tail = R.delivery_tail(d).first()
    assert tail["orders"] == 1 and approx(tail["share_pct"], 33.333333)
    perf = [tuple(r) for r in R.state_delivery_performance(d).collect()]
    assert perf == [("AA", 1, 1.0, 10.0, 100.0), ("BB", 1, 0.0, 13.0, 0.0)]
    bands = [(r["bucket_order"], r["orders"], r["share"]) for r in R.late_buckets(d).collect()]
    assert bands == [(1, 1, 50.0), (2, 1, 50.0), (3, 0, 0.0), (4, 0, 0.0), (5, 0, 0.0), (6, 0, 0.0)]
    assert R.late_buckets(d).first()["bucket"] == "On-time / early"
    worst = [tuple(r) for r in R.worst_sellers(m.fct_order_items, d, min_orders=1).collect()]
    assert worst == [("s2", 1, 0.0, 70.5), ("s1", 2, 66.7, 11.0)]


def test_all_mart_rules_pass_on_the_example(m):
    report = Q.quality_report({**m.marts(), "category_lookup": m.category_lookup})
    rows = report.collect()
    assert len(rows) == 42
    assert all(r["passed"] for r in rows), [r for r in rows if not r["passed"]]


def test_reconciliation_laws_hold(m):
    r = A.mart_totals_reconciliation(m.fct_orders, m.fct_order_items, m.fct_payments, m.orders).first()
    assert r["item_count_total"] == r["matched_line_rows"] == 5
    assert r["items_subtotal_orders"] == r["items_subtotal_lines"] == D(140)
    assert r["payment_total_orders"] == r["payment_value_matched"] == D(150)
    assert r["unmatched_line_rows"] == 0 and r["unmatched_payment_rows"] == 0
