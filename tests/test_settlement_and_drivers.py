"""Settlements, score drivers and demand forecasts.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from martcraft.operators import forecasts, settlement

from .worked_example import D, models, ts


def order(order_id, bought, status="delivered"):
    return (order_id, "c1", status, bought, None, None, None, None)


def line(order_id, number, seller, price, freight=0, product="p1"):
    return (order_id, number, product, seller, None, D(price), D(freight))


def test_left_over_cents_go_to_those_who_lost_most(spark):
    lines = [
        # 1.00 over three equal sellers leaves a cent; NULL comes last in ties.
        line("o1", 1, "s2", 5), line("o1", 2, None, 5), line("o1", 3, "s1", 4, 1), line("o1", 3, "s1", 4, 1),
        # Nothing to weigh by: halves, and the odd cent goes to the lower id.
        line("o2", 1, "s1", 0), line("o2", 2, "s2", None, None),
        line("o3", 1, "s1", 7), line("o4", 1, "s1", 7), line("o5", 1, "s1", 7),
    ]
    payments = [
        ("o1", 1, "card", 1, D("0.40")), ("o1", 2, "card", 1, D("0.60")), ("o1", 2, "card", 1, D("0.60")),
        ("o2", 1, "card", 1, D("0.03")), ("o4", 1, "card", 1, D(9)), ("o6", 1, "card", 1, D(9)),
    ]
    # o3 was never paid, o4 wasn't delivered, o5 is unknown and o6 has no lines.
    orders = [order("o1", ts(1, 1)), order("o2", ts(1, 31)), order("o3", ts(2, 1)), order("o4", ts(2, 1), "shipped"), order("o6", ts(2, 1))]
    m = models(spark, purchases=orders, order_lines=lines, order_payments=payments)
    splits = settlement.order_splits(m.orders, m.order_items, m.payments)
    january, february = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    assert {tuple(r) for r in splits.collect()} == {
        ("o1", "s1", january, D(5), D("0.34")), ("o1", "s2", january, D(5), D("0.33")), ("o1", None, january, D(5), D("0.33")),
        ("o2", "s1", january, D(0), D("0.02")), ("o2", "s2", january, D(0), D("0.01")), ("o3", "s1", february, D(7), D(0)),
    }
    assert {tuple(r) for r in settlement.seller_settlement(splits).collect()} == {
        ("s1", january, 2, D(5), D("0.36")), ("s1", february, 1, D(7), D(0)), ("s2", january, 2, D(5), D("0.34")),
        (None, january, 1, D(5), D("0.33")),
    }
    assert settlement.order_splits(m.orders.where("false"), m.order_items, m.payments).count() == 0


def test_splits_equal_exact_fractions(spark):
    rng = random.Random(5)
    sizes = {f"o{i}": rng.randint(1, 6) for i in range(60)} | {"hot": 400}
    lines = [line(o, n, f"s{rng.randint(0, 2 * size)}", rng.randint(0, 40), rng.randint(0, 3)) for o, size in sizes.items() for n in range(size)]
    payments = [(o, 1, "card", 1, Decimal(rng.randint(0, 99_999)) / 100) for o in sizes]
    m = models(spark, purchases=[order(o, ts(1, 1)) for o in sizes], order_lines=lines, order_payments=payments)
    got = {(r.order_id, r.seller_id): r.paid for r in settlement.order_splits(m.orders, m.order_items, m.payments).collect()}

    value = defaultdict(Counter)
    for o, _, _, seller, _, price, freight in lines:
        value[o][seller] += price + freight
    expected = {}
    for o, _, _, _, paid in payments:
        total = sum(value[o].values())
        exact = {s: Fraction(paid) * 100 * (Fraction(v) / Fraction(total) if total else Fraction(1, len(value[o]))) for s, v in value[o].items()}
        cents = {s: int(e) for s, e in exact.items()}
        for s in sorted(exact, key=lambda s: (cents[s] - exact[s], s))[: int(paid * 100) - sum(cents.values())]:
            cents[s] += 1
        expected |= {(o, s): Decimal(c) / 100 for s, c in cents.items()}
    assert got == expected


SCORED = (
    "order_id string, delivered_on_time boolean, days_to_delivery double, item_count long, distinct_seller_count long, "
    "freight_total decimal(22,2), avg_review_score double"
)


def deliveries(n, rng):
    return [
        (f"o{i}", rng.random() < 0.7, rng.uniform(1, 40), rng.randint(1, 5), rng.randint(1, 3), D(rng.randint(100, 9000) / 100), float(rng.randint(1, 5)))
        for i in range(n)
    ]


def test_demand_forecast_knows_only_the_past(spark):
    cutoff = dt.datetime(2018, 6, 4)
    # Ten sales of p1 in each of 20 weeks; p2 sold once, a week before the cutoff; p4 isn't in the catalog.
    sales = [(cutoff - dt.timedelta(days=7 * w, hours=-1), "p1") for w in range(1, 21) for _ in range(10)]
    sales += [(cutoff - dt.timedelta(days=7), "p2"), (cutoff - dt.timedelta(days=1), "p4")]
    later = [(cutoff + dt.timedelta(days=7), "p1"), (cutoff + dt.timedelta(days=28), "p2"), (cutoff, "p3")]

    def forecast(sold, **options):
        orders = [order(f"o{i}", bought) for i, (bought, _) in enumerate(sold)]
        lines = [line(f"o{i}", 1, "s1", 1, product=product) for i, (_, product) in enumerate(sold)]
        m = models(spark, purchases=orders, order_lines=lines + lines[:5])
        products = m.products.select("product_id", "product_id").toDF("product_id", "product_category").where("product_id <> 'p4'")
        found = forecasts.category_demand_forecast(m.orders, m.order_items, products, **options).collect()
        return {(r.product_category, (r.week_start - cutoff.date()).days // 7): (r.lines, r.forecast_lines) for r in found}

    expected = {("p1", w): (int(w == 1), 10.0) for w in range(4)} | {("p2", w): (0, 1.0) for w in range(4)}
    assert forecast(sales + later) == expected
    # The cutoff may lie at the end of what is known.
    assert forecast(sales, cutoff="2018-06-04") == {key: (0, value) for key, (_, value) in expected.items()}
    assert forecast([]) == {}
