"""How many different people buy, for any span of days, from small daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.operators.marts import customer_orders

# A sketch has 2 to this power registers; counts are then off by less than 1 % as a rule.
SKETCH_BITS = 14


def daily_buyers(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """``(day, orders, people)``: the orders of each purchase day and a sketch of the people who bought.

    A sketch stands for a set of people.  It has a fixed size, however many there are, and
    sketches of several days can be merged, in which people who bought on more than one
    count once.
    """
    bought = customer_orders(dim_customers, fct_orders)
    return bought.groupBy(F.to_date("order_purchase_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("people")
    )


def active_buyers_by_span(daily: DataFrame, spans: Sequence[int]) -> DataFrame:
    """``(day, span_days, orders, buyers)`` for every span of so many days that ends on a day between the first and last.

    Only ``daily_buyers`` summaries are read.  There is one for each day, so the windows
    stay small however many orders there are.
    """
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    numbered = days.select("day", "orders", "people", number.alias("number"))
    parts = []
    for span in spans:
        window = Window.orderBy("number").rangeBetween(1 - span, 0)
        orders, people = F.sum("orders").over(window), F.hll_union_agg("people").over(window)
        parts.append(F.struct(
            F.lit(span).alias("span_days"), F.coalesce(orders, F.lit(0)).alias("orders"),
            F.when(orders > 0, F.hll_sketch_estimate(people)).otherwise(0).cast("long").alias("buyers"),
        ))
    return numbered.select("day", F.array(*parts).alias("spans")).select("day", F.inline("spans"))
