"""Timelines, comparisons, searches and forecasts, with results worked out by hand.  All rows are made up for the tests."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from martcraft.operators import buyers, forecasts, marketing, search, timelines
from martcraft.operators.comparison import table_changes
from martcraft.operators.sequences import in_sequence
from martcraft.schemas import ORDERS

from .worked_example import D, models, ts


def rows(df):
    return {tuple(r) for r in df.collect()}


def order(order_id, bought, delivered=None, status="delivered", customer="c1", estimate=None):
    return (order_id, customer, status, bought, None, None, delivered, estimate)


def test_in_sequence_carries_over_partition_borders(spark):
    # Two thirds of the rows are of one group, which therefore spans several of the eight partitions.
    table = spark.range(300).select(F.when(F.col("id") < 200, "hot").when(F.col("id") < 290, "b").alias("g"), "id")
    got = in_sequence(table, ["g"], ["id"]).collect()
    assert len(got) == 300
    for row in got:
        first = 0 if row.g == "hot" else 200 if row.g == "b" else 290
        assert row.running == row.id - first + 1
        assert (row.previous.id if row.previous else None) == (row.id - 1 if row.id > first else None)
    assert in_sequence(table.where("false"), ["g"], ["id"]).count() == 0


def test_orders_under_way(spark):
    orders = [
        order("o1", ts(1, 1), ts(1, 3)), order("o2", ts(1, 3), ts(1, 5), status=None), order("o3", ts(1, 3), status="shipped"),
        order("o4", ts(1, 1), status="canceled"), order("o5", ts(1, 1)), order("o6", ts(1, 4), ts(1, 4)),
    ]
    table = spark.createDataFrame(orders, ORDERS)
    assert rows(timelines.orders_under_way(table)) == {(ts(1, 1), 1, 0, 1), (ts(1, 3), 2, 1, 2), (ts(1, 5), 0, 1, 1)}
    assert timelines.orders_under_way(table.where("false")).count() == 0


def test_product_price_changes(spark):
    lines = [
        ("o2", 1, "p1", "s1", None, D(12), D(0)), ("o2", 1, "p1", "s1", None, D(12), D(0)), ("o1", 2, "p1", "s2", None, D(9), D(0)),
        ("o1", 1, "p1", "s1", None, D(10), D(0)), ("o1", 3, None, "s1", None, D(1), D(0)), ("o9", 1, "p1", "s1", None, D(1), D(0)),
    ]
    m = models(spark, order_lines=lines)
    assert rows(timelines.product_price_changes(m.orders, m.order_items)) == {
        ("o1", 1, "p1", D(10), ts(1, 1), None, None, None), ("o1", 2, "p1", D(9), ts(1, 1), D(10), ts(1, 1), D(-1)),
        ("o2", 1, "p1", D(12), ts(1, 10), D(9), ts(1, 1), D(3)),
    }
    assert timelines.product_price_changes(m.orders, m.order_items.where("false")).count() == 0


def test_reorder_waiting_curve(spark):
    # u1 orders again after 9 days 12 hours and is then still waiting; u2 has waited 30 days, u3 only 5.
    orders = [
        order("o1", ts(1, 1)), order("o2", ts(1, 10, 12), customer="c2"), order("o3", ts(1, 1), customer="c3"),
        order("o4", ts(1, 26), customer="c4"), order("o5", ts(1, 31), customer="c5"),
    ]
    m = models(spark, purchases=orders)
    # u3 orders again after 5 days, while u1 and u2 wait on.
    assert rows(timelines.reorder_waiting_curve(m.dim_customers, m.orders)) == {(1, 5, 3, 1, 1 - 1 / 3), (1, 9, 2, 1, (1 - 1 / 3) / 2)}
    assert timelines.reorder_waiting_curve(m.dim_customers, m.orders.where("false")).count() == 0


def test_person_location_history(spark):
    people = [
        ("c1", "u1", "987", "x", None), ("c2", "u1", "00987", None, "AA"), ("c3", "u1", "123456", "y", "BB"),
        ("c4", "u1", "0987", "z", "AA"),
    ]
    # The first two are at the same time, so their ids decide.
    orders = [order("o1", ts(1, 1)), order("o2", ts(1, 1), customer="c2"), order("o3", ts(2, 1), customer="c3"), order("o4", ts(3, 1), customer="c4")]
    m = models(spark, shoppers=people, purchases=orders)
    assert rows(timelines.person_location_history(m.dim_customers, m.orders)) == {
        ("u1", 1, "00987", None, "AA", ts(1, 1), ts(2, 1), 2), ("u1", 2, "123456", "y", "BB", ts(2, 1), ts(3, 1), 1),
        ("u1", 3, "00987", "z", "AA", ts(3, 1), None, 1),
    }
    assert timelines.person_location_history(m.dim_customers.where("false"), m.orders).count() == 0


def test_late_delivery_risk_knows_only_the_past(spark):
    day = dt.timedelta(days=1)
    # Orders that had to arrive within five days were late, the others weren't.
    past = [
        order(f"p{i}", ts(1, 1) + i * day, ts(1, 1) + (i + 10) * day, customer=f"c{i % 6}", estimate=ts(1, 1) + (i + 5 + 15 * (i % 3 > 0)) * day)
        for i in range(90)
    ]
    ahead = [
        order("tight", ts(7, 1), ts(7, 20), estimate=ts(7, 6)), order("ample", ts(7, 1), None, customer=None, estimate=ts(7, 21)),
        order("open", ts(8, 31), ts(9, 5)),
    ]
    m = models(spark, purchases=past + ahead)
    got = {r[0]: (r[1], r[2]) for r in forecasts.late_delivery_risk(m.orders, m.order_items, m.customers, m.sellers).collect()}
    assert set(got) == {"tight", "ample", "open"}
    assert got["tight"][0] > 0.7 > 0.3 > got["ample"][0] and [got[o][1] for o in ("tight", "ample", "open")] == [True, None, None]
    # What happens later changes nothing.
    later = [(o, c, "canceled", b, b, b, ts(8, 30), e) for o, c, _, b, _, _, _, e in ahead]
    changed = models(spark, purchases=past + later)
    again = {r[0]: r[1] for r in forecasts.late_delivery_risk(changed.orders, m.order_items, m.customers, m.sellers).collect()}
    assert again == pytest.approx({o: p for o, (p, _) in got.items()})
    # Nothing to learn from, and nothing at all.
    unknown = models(spark, purchases=ahead)
    assert {r[1] for r in forecasts.late_delivery_risk(unknown.orders, m.order_items, m.customers, m.sellers).collect()} == {0.5}
    assert forecasts.late_delivery_risk(m.orders.where("false"), m.order_items, m.customers, m.sellers).count() == 0


def test_table_changes(spark):
    schema = "k int, a string, b double"
    earlier = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0), (3, "y", None), (None, "n", 0.0), (5, None, 7.0)], schema)
    later = spark.createDataFrame([(1, "x", 1.0), (2, "z", None), (4, None, None), (None, "n", 1.0), (5, None, 7.0)], schema)
    got = {(r.k, r.change, tuple(r.changed_columns)) for r in table_changes(earlier, later, ["k"]).collect()}
    assert got == {(2, "changed", ("a", "b")), (3, "removed", ()), (4, "added", ()), (None, "changed", ("b",))}
    assert {r.change for r in table_changes(later, earlier.where("k = 1"), ["k"]).collect()} == {"removed"}
    assert table_changes(earlier, earlier, ["k"]).count() == table_changes(earlier.where("false"), earlier.where("false"), ["k"]).count() == 0


def test_review_search(spark, scratch_dir):
    reviews = [
        ("r1", "o1", 5, "Não", "recebi, NÃO!", None, None), ("r1", "o1", 5, "Não", "recebi, NÃO!", None, None),
        ("r2", "o2", 1, None, "nota 10", None, None), ("r3", "o3", 1, " ", None, None, None), ("r4", "o4", 1, "", "a b c d", None, None),
    ]
    path = f"{scratch_dir}/index-{uuid.uuid4().hex}"
    search.store_review_index(models(spark, order_reviews=reviews).raw("order_reviews"), path)
    got = {(r.search, r.review_id): r.score for r in search.search_reviews(spark, path, ["recebi NAO", "10", "nada"]).collect()}
    rare = math.log(1 + 2.5 / 1.5)  # one of the three reviews with words
    expected = rare * 2.2 * 1 / (1 + 0.3 + 0.9) + rare * 2.2 * 2 / (2 + 0.3 + 0.9)
    assert got == pytest.approx({("recebi NAO", "r1"): expected, ("10", "r2"): rare * 2.2 / (1 + 0.3 + 0.9 * 2 / 3)})


def test_active_buyers_by_span(spark):
    orders = [order("o1", ts(1, 1)), order("o2", ts(1, 1, 5), customer="c2"), order("o3", ts(1, 3), customer="c3"), order("o4", ts(1, 3), customer="c9")]
    m = models(spark, purchases=orders)
    got = rows(buyers.active_buyers_by_span(buyers.daily_buyers(m.dim_customers, m.orders), [1, 3]))
    days = [dt.date(2018, 1, d) for d in (1, 2, 3)]
    assert got == {(days[0], 1, 2, 1), (days[1], 1, 0, 0), (days[2], 1, 1, 1), (days[0], 3, 2, 1), (days[1], 3, 2, 1), (days[2], 3, 3, 2)}
    assert buyers.active_buyers_by_span(buyers.daily_buyers(m.dim_customers, m.orders.where("false")), [7]).count() == 0


def test_fair_seller_ranking(spark):
    card = spark.createDataFrame([("a", 1, 1.0), ("b", 100, 0.95), ("c", 100, 0.5), ("d", 100, 0.95)], "seller_id string, line_rows long, on_time_rate double")
    got = {r.seller_id: r for r in marketing.fair_seller_ranking(card).collect()}
    assert [got[s].rank for s in "bdac"] == [1, 1, 3, 4]  # one line says little, so its seller is near the overall rate
    assert 0.5 < got["c"].fair_rate < got["a"].fair_rate < got["b"].fair_rate < 0.95
    alike = marketing.fair_seller_ranking(card.where("seller_id IN ('b', 'd')")).collect()
    assert [(r.fair_rate, r.rank) for r in alike] == [(pytest.approx(0.95), 1)] * 2
    assert marketing.fair_seller_ranking(card.where("false")).count() == 0


def test_unusual_category_months(spark):
    # Twice or three times a month for three years, but forty times in one month.
    months = [dt.datetime(2018 + i // 12, i % 12 + 1, 1) for i in range(36)]
    sales = [40 if i == 17 else 2 + i % 2 * (i % 5 > 1) for i in range(36)]
    orders = [order(f"o{i}", month) for i, month in enumerate(months)]
    lines = [(f"o{i}", n, "p1", "s1", None, D(1), D(0)) for i, many in enumerate(sales) for n in range(many)]
    m = models(spark, purchases=orders, order_lines=lines + lines[:1])
    got = marketing.unusual_category_months(m.orders, m.order_items, m.dim_products).collect()
    assert {r.month: r.lines for r in got} == {month.date(): many for month, many in zip(months, sales)}
    assert months[17].date() in {r.month for r in got if r.unusual and r.score > 0}
    one_year = marketing.unusual_category_months(m.orders.where("order_purchase_ts < '2019-01-01'"), m.order_items, m.dim_products)
    assert {(r.score, r.unusual) for r in one_year.collect()} == {(None, False)}
    assert marketing.unusual_category_months(m.orders.where("false"), m.order_items, m.dim_products).count() == 0
