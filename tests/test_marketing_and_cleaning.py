"""Customer scores, product pairs and the cleaning refresh, with results worked out by hand.

The rows are made up for the tests, faulty ones included.
"""

import uuid

from martcraft.operators import marketing
from martcraft.plans.clean import build_clean_marts

from .worked_example import CUSTOMERS, D, ITEMS, ORDERS, PAYMENTS, REVIEWS, models, ts


def test_customer_scores(spark):
    got = {r[0]: tuple(r)[1:] for r in marketing.customer_rfm_scores(models(spark).dim_customers_unique).collect()}
    assert got == {
        "u1": (81.0, 3, D(55), 1, 4, 2),
        "u2": (31.0, 1, D(40), 2, 1, 1),
        "u3": (0.0, 2, D(55), 4, 2, 2),
    }
    assert marketing.customer_rfm_scores(models(spark).dim_customers_unique.where("false")).count() == 0


def test_products_bought_together(spark):
    baskets = {"o1": ["p1", "p2", "p1"], "o2": ["p3", "p2", "p1"], "o3": ["p1"], "o4": [None]}
    lines = [(o, i, p, "s1", ts(1, 2), D(1), D(1)) for o, products in baskets.items() for i, p in enumerate(products)]
    got = {tuple(r) for r in marketing.products_bought_together(models(spark, order_lines=lines).order_items).collect()}
    assert got == {("p1", "p2", 2, 3, 2, 1.0), ("p1", "p3", 1, 3, 1, 1.0), ("p2", "p3", 1, 2, 1, 1.5)}


def test_clean_marts_leave_repeated_and_faulty_rows_out(spark, scratch_dir):
    no_times = (ts(1, 1), None, None, None, None)
    m = models(
        spark,
        shoppers=CUSTOMERS + CUSTOMERS[:1],
        purchases=ORDERS + ORDERS[:2] + [("o7", "c9", None, *no_times), ("o8", None, "shipped", *no_times)],
        order_lines=ITEMS + [
            ("o7", 1, "p1", "s1", ts(1, 2), D(1), D(1)), ("o1", 3, "p9", "s9", ts(1, 2), D(1), D(1)),
            ("o1", 4, None, None, ts(1, 2), D(1), D(1)),
        ],
        order_payments=PAYMENTS + [("o9", 1, "card", 1, D(1))],
        order_reviews=REVIEWS + [("r4", "o1", 6, None, None, ts(1, 12), None), ("r5", "o1", None, None, None, ts(1, 12), None)],
    )
    location = f"{scratch_dir}/clean-{uuid.uuid4().hex}"
    for _ in range(2):  # a second run replaces the first
        got = [tuple(r) for r in build_clean_marts(m, location).collect()]
        assert got == [
            ("shoppers", 7, 1, 0, 6), ("merchants", 2, 0, 0, 2), ("product_catalog", 3, 0, 0, 3),
            ("purchases", 10, 2, 2, 6), ("order_lines", 8, 0, 2, 6), ("order_payments", 6, 0, 1, 5),
            ("order_reviews", 5, 0, 2, 3),
        ]
        faults = {r.order_id: r.faults for r in spark.table("quarantined_purchases").collect()}
        assert faults == {
            "o7": ["order_status is missing", "customer_id is missing or unknown"],
            "o8": ["customer_id is missing or unknown"],
        }
        assert spark.table("fct_order_items").count() == 6
    rules = spark.table("clean_mart_rules")
    assert rules.count() == 42 and rules.where("table LIKE 'fct%' AND NOT passed").isEmpty()
