"""A small invented marketplace, with results worked out by hand.

The rows are made up for the tests.  Dates are in 2018.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from martcraft import schemas
from martcraft.plans.model import MartSet


def ts(month: int, day: int, hour: int = 0, minute: int = 0):
    return dt.datetime(2018, month, day, hour, minute)


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


CUSTOMERS = [
    ("c1", "u1", "01000", "city a", "AA"),
    ("c2", "u1", "02000", "city b", "BB"),
    ("c3", "u2", "03000", "city c", None),
    ("c4", "u3", "01000", "city a", "AA"),
    ("c5", "u3", "05000", "city e", None),
    ("c6", "u1", "01000", "city a", "AA"),
]

ORDERS = [
    ("o1", "c1", "delivered", ts(1, 1), ts(1, 1, 1, 30), None, ts(1, 11), ts(1, 11)),
    ("o2", "c2", "delivered", ts(1, 10), None, None, ts(1, 23), ts(1, 20)),
    ("o3", "c3", "delivered", ts(3, 1), ts(3, 1, 0, 30), None, ts(5, 10, 12), None),
    ("o4", "c4", "canceled", ts(3, 5), None, None, None, ts(3, 20)),
    ("o5", "c5", "shipped", ts(4, 1), ts(4, 1, 2), None, None, ts(4, 20)),
    ("o6", "c6", "delivered", None, None, None, None, None),
]

ITEMS = [
    ("o1", 1, "p1", "s1", ts(1, 2), D(10), D(1)),
    ("o1", 2, "p1", "s1", ts(1, 2), D(10), D(1)),
    ("o2", 1, "p2", "s1", ts(1, 12), D(30), D(3)),
    ("o3", 1, "p3", "s2", ts(3, 3), D(40), None),
    ("o4", 1, "p1", "s2", ts(3, 7), D(50), D(5)),
]

PAYMENTS = [
    ("o1", 1, "card", 3, D(20)),
    ("o1", 2, "voucher", 1, D(2)),
    ("o2", 1, "card", None, D(33)),
    ("o3", 1, "card", 0, D(40)),
    ("o4", 1, "card", 1, D(55)),
]

REVIEWS = [
    ("r1", "o1", 5, "good", "fine", ts(1, 12), ts(1, 12, 6)),
    ("r2", "o1", 2, "", None, ts(1, 15), None),
    ("r3", "o2", 3, None, None, ts(1, 21), ts(1, 22)),
]

PRODUCTS = [
    ("p1", "tools", 10, 100, 1, 500, 10, 10, 10),
    ("p2", None, None, None, None, 200, 5, 5, 5),
    ("p3", "Tools", 12, 120, 2, 300, 1, 2, None),
]

SELLERS = [("s1", "11000", "city s", "AA"), ("s2", "12000", "city t", "BB")]

LOOKUP = [(None, "Unknown", "Unknown"), ("tools", "Hand Tools", "Workshop")]


def raw_tables(spark: SparkSession, **overrides) -> dict:
    rows = {
        "shoppers": CUSTOMERS,
        "merchants": SELLERS,
        "product_catalog": PRODUCTS,
        "purchases": ORDERS,
        "order_lines": ITEMS,
        "order_payments": PAYMENTS,
        "order_reviews": REVIEWS,
        "category_lookup": LOOKUP,
    }
    rows.update(overrides)
    return {
        name: spark.createDataFrame(data, schemas.RAW_SCHEMAS[name]) for name, data in rows.items()
    }


def models(spark: SparkSession, **overrides) -> MartSet:
    return MartSet(spark, raw=raw_tables(spark, **overrides))
