"""Data checks find planted faults and pass clean input."""

from decimal import Decimal

from martcraft.operators import quality as Q

from .worked_example import ITEMS, ORDERS, REVIEWS, models, ts


def test_checks_on_planted_faults(spark):
    orders = ORDERS + [("o7", "c_missing", None, ts(2, 1), None, None, None, None)]
    items = ITEMS + [ITEMS[0], ("o1", 9, "p_gone", "s1", ts(1, 1), Decimal("1.00"), None)]
    reviews = REVIEWS + [("r9", "o3", 6, None, None, ts(3, 3), None), ("r10", "o3", None, None, None, ts(3, 3), None)]
    m = models(spark, purchases=orders, order_lines=items, order_reviews=reviews)

    nulls = Q.check_not_null(m.orders, "order_status").collect()
    assert [r["order_id"] for r in nulls] == ["o7"]

    dups = Q.check_unique(m.fct_order_items, "order_item_key").collect()
    assert [(r["order_item_key"], r["n"]) for r in dups] == [("o1-1", 2)]

    orphans = Q.check_relationship(m.order_items, "product_id", m.products, "product_id").collect()
    assert [r["product_id"] for r in orphans] == ["p_gone"]

    bad = Q.check_accepted_values(m.reviews, "review_score", [1, 2, 3, 4, 5]).collect()
    assert [(r["review_score"], r["n"]) for r in bad] == [(6, 1)]

    report = {
        (r["table"], r["column"], r["check"]): r["failures"]
        for r in Q.quality_report({**m.marts(), "category_lookup": m.category_lookup}).collect()
    }
    assert report[("fct_orders", "order_status", "not_null")] == 1
    assert report[("fct_orders", "customer_id", "relationships")] == 1
    assert report[("fct_order_items", "order_item_key", "unique")] == 1
    assert report[("fct_order_items", "product_id", "relationships")] == 1
    assert report[("fct_reviews", "review_score", "accepted_values")] == 1
    assert report[("fct_reviews", "review_score", "not_null")] == 1
    assert report[("dim_customers", "customer_id", "unique")] == 0


def test_relationship_ignores_null_keys_and_counts_repeats(spark):
    child = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    parent = spark.createDataFrame([("b",), ("b",)], "k string")
    assert Q.check_relationship(child, "k", parent).count() == 2


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",), ("y",), ("y",), ("y",)], "k string")
    assert [(r["k"], r["n"]) for r in Q.check_unique(df, "k").collect()] == [("y", 3)]


def test_accepted_values_count_distinct_values_in_report(spark):
    df = spark.createDataFrame([("a",), ("z",), ("z",), ("q",), (None,)], "v string")
    report = Q.quality_report({"t": df}, [Q.Rule("t", "v", "accepted_values", values=("a",))]).first()
    assert report["failures"] == 2 and report["passed"] is False


def test_example_models_rules(spark):
    tables = Q.example_models(spark)
    rows = {(r["table"], r["check"]): r["failures"] for r in Q.quality_report(tables, Q.EXAMPLE_RULES).collect()}
    assert rows == {
        ("example_first", "not_null"): 1,
        ("example_first", "unique"): 0,
        ("example_second", "not_null"): 0,
        ("example_second", "unique"): 0,
    }
