"""Analyses of the small invented marketplace, with results worked out by hand."""

from martcraft.operators import analytics

from .worked_example import D, models, ts


def test_repeat_rate_by_first_review(spark):
    m = models(spark)
    got = {tuple(r) for r in analytics.repeat_rate_by_first_review(m.dim_customers, m.fct_orders).collect()}
    # u1's first order o1 has scores 5 and 2, and two orders follow; u2 and u3 left no review, u3 ordered twice.
    assert got == {("positive", 1, 1, 1.0), (None, 2, 1, 0.5)}


def test_seller_without_a_price_has_no_revenue(spark):
    lines = [("o1", 1, "p1", "s0", ts(1, 2), None, D(1)), ("o1", 2, "p1", "s1", ts(1, 2), D(10), D(1))]
    m = models(spark, order_lines=lines)
    (row,) = analytics.seller_revenue_concentration(m.fct_order_items).collect()
    assert (row.sellers, row.revenue, row.hhi, row.top_seller_id, row.top_seller_share) == (1, D(10), 1.0, "s1", 1.0)
