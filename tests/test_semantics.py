"""Edge cases of the marts and reports: NULLs, ties, rounding, edges and empty input."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martcraft.functions import late_band_label, late_band_order, round_half_even
from martcraft.operators import reports as R

from martcraft.plans.model import MartSet

from .worked_example import ITEMS, ORDERS, models, ts


def test_null_status_is_kept_by_monthly_revenue(spark):
    orders = ORDERS + [("o7", "c1", None, ts(2, 2), None, None, None, None)]
    m = models(spark, purchases=orders)
    feb = [r for r in R.monthly_revenue(m.fct_orders).collect() if r["month"] == dt.date(2018, 2, 1)]
    assert len(feb) == 1 and feb[0]["orders"] == 1


def test_tied_purchase_times_go_to_greatest_order_id(spark):
    customers = [("c1", "u1", "1", "x", "AA"), ("c2", "u1", "2", "y", "BB")]
    orders = [
        ("o1", "c1", "delivered", ts(1, 1), None, None, None, None),
        ("o2", "c2", "delivered", ts(1, 1), None, None, None, None),
    ]
    m = models(spark, shoppers=customers, purchases=orders)
    assert m.dim_customers_unique.first()["latest_customer_state"] == "BB"


def test_half_even_rounding_of_rates(spark):
    df = spark.createDataFrame([(13 / 16,), (0.8135,), (2 / 3,)], "r double")
    got = [r[0] for r in df.select(round_half_even(F.col("r") * 100, 1)).collect()]
    assert got == [81.2, 81.4, 66.7]


def test_thirteen_of_sixteen_on_time_shows_81_2(spark):
    customers = [(f"c{i}", f"u{i}", "1", "x", "AA") for i in range(16)]
    orders = [
        (f"o{i}", f"c{i}", "delivered", ts(1, 1), None, None, ts(1, 5), ts(1, 5) if i < 13 else ts(1, 2))
        for i in range(16)
    ]
    m = models(spark, shoppers=customers, purchases=orders, order_lines=[], order_payments=[], order_reviews=[])
    row = R.state_delivery_performance(m.delivered_orders).first()
    assert row["orders"] == 16 and row["on_time_pct"] == 81.2


def test_band_edges_are_right_closed(spark):
    values = [(-1.0,), (0.0,), (0.2,), (3.0,), (3.0001,), (7.0,), (14.0,), (30.0,), (30.5,), (None,)]
    df = spark.createDataFrame(values, "d double")
    got = [tuple(r) for r in df.select(late_band_order("d"), late_band_label("d")).collect()]
    assert [g[0] for g in got] == [1, 1, 2, 2, 3, 3, 4, 5, 6, None]
    assert got[2][1] == "1–3 days late" and got[-2][1] == "30+ days late"


def test_histogram_puts_exactly_sixty_days_in_the_last_bin(spark):
    df = spark.createDataFrame([(60.0,), (59.5,), (-0.5,), (60.01,), (0.0,)], "days_to_delivery double")
    got = [tuple(r) for r in R.delivery_histogram(df).collect()]
    assert got == [(-1.0, 0.0, 1), (0.0, 1.0, 1), (59.0, 60.0, 2)]


def test_top_k_ties_break_on_keys(spark):
    products = [(f"p{i}", f"cat{i}", 1, 1, 1, 1, 1, 1, 1) for i in range(3)]
    lookup = [(f"cat{i}", f"Cat {i}", "G") for i in range(3)]
    items = [(f"o{i}", 1, f"p{i}", "s1", ts(1, 1), Decimal("10.00"), Decimal("0.00")) for i in (2, 1, 0)]
    m = models(spark, product_catalog=products, category_lookup=lookup, order_lines=items)
    top = [r["product_category"] for r in R.top_categories(m.fct_order_items, m.dim_products, limit=2).collect()]
    assert top == ["Cat 0", "Cat 1"]


def test_empty_input_gives_zero_counts_and_null_means(spark):
    m = models(
        spark, purchases=[], order_lines=[], order_payments=[], order_reviews=[], shoppers=[],
    )
    k = R.executive_kpis(m.fct_orders).first()
    assert (k["total_orders"], k["total_customers"], float(k["total_revenue"])) == (0, 0, 0.0)
    assert k["avg_order_value"] is None and k["on_time_rate"] is None
    d = R.delivery_kpis(m.delivered_orders).first()
    assert d["delivered_orders"] == 0 and d["late_orders"] == 0
    assert d["median_days"] is None and d["late_pct"] is None
    assert R.top_state_share(R.state_orders(m.fct_orders, m.dim_customers)).count() == 0
    bands = R.late_buckets(m.delivered_orders).collect()
    assert len(bands) == 6 and all(b["orders"] == 0 and b["share"] is None for b in bands)
    tail = R.delivery_tail(m.delivered_orders).first()
    assert tail["orders"] == 0 and tail["share_pct"] is None


def test_lines_with_missing_order_or_product(spark):
    extra = [
        ("o_missing", 1, "p1", "s1", ts(1, 1), Decimal("5.00"), Decimal("1.00")),
        ("o1", 3, "p_unknown", "s1", ts(1, 1), Decimal("7.00"), Decimal("1.00")),
    ]
    m = models(spark, order_lines=ITEMS + extra)
    items = {r["order_item_key"]: r for r in m.fct_order_items.collect()}
    assert items["o_missing-1"]["customer_id"] is None and items["o_missing-1"]["order_status"] is None
    cats = {r["product_category"]: r for r in R.top_categories(m.fct_order_items, m.dim_products).collect()}
    # the missing-order line still counts (all statuses); the unknown product drops
    assert cats["Hand Tools"]["orders"] == 3
    assert sum(r["orders"] for r in cats.values()) == 5
    o1 = {r["order_id"]: r for r in m.fct_orders.collect()}["o1"]
    assert o1["item_count"] == 3 and o1["distinct_product_count"] == 2


def test_marts_do_not_depend_on_partitioning(spark):
    m = models(spark)
    raw = {
        name: df.repartition(5)
        for name, df in {
            "purchases": m.raw("purchases"),
            "order_lines": m.raw("order_lines"),
            "order_payments": m.raw("order_payments"),
            "order_reviews": m.raw("order_reviews"),
        }.items()
    }
    m2 = MartSet(spark, raw={**{t: m.raw(t) for t in ("shoppers", "merchants", "product_catalog", "category_lookup")}, **raw})
    assert m.fct_orders.exceptAll(m2.fct_orders).count() == 0
    assert m2.fct_orders.exceptAll(m.fct_orders).count() == 0


def test_review_text_counts_whole_messages(spark):
    from martcraft.operators.analytics import review_text_by_score
    from martcraft.schemas import RAW_REVIEWS

    # Messages made up for the test: leading line break, blank-only, emoji, long text.
    long_text = "muito bom " * 2000
    rows = [
        ("r1", "o1", 5, None, "\nchegou rápido 👍", ts(1, 1), None),
        ("r2", "o2", 5, None, " \t\r\n ", ts(1, 1), None),
        ("r3", "o3", 5, None, long_text, ts(1, 1), None),
        ("r4", "o4", 1, None, None, ts(1, 1), None),
    ]
    out = {r["review_score"]: r for r in review_text_by_score(spark.createDataFrame(rows, RAW_REVIEWS)).collect()}
    five = out[5]
    assert five["reviews"] == 3 and five["messages"] == 2
    assert five["avg_message_words"] == (3 + 4000) / 2
    assert five["avg_message_chars"] == (len("\nchegou rápido 👍") + len(long_text)) / 2
    assert out[1]["messages"] == 0 and out[1]["avg_message_words"] is None


def test_custom_lateness_bands(spark):
    import pytest

    df = spark.createDataFrame([(-1.0,), (1.0,), (5.0,), (None,)], "days_late_vs_estimate double")
    rows = [tuple(r) for r in R.late_buckets(df, edges=(0, 2), labels=("early", "soon", "late")).collect()]
    assert [(b, o, n) for b, o, n, _ in rows] == [("early", 1, 1), ("soon", 2, 1), ("late", 3, 1)]
    with pytest.raises(ValueError):
        R.late_buckets(df, edges=(0, 2), labels=("early", "late"))
