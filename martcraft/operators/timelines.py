"""How orders, prices and people change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcraft.operators.marts import customer_orders
from martcraft.operators.sequences import in_sequence

_MICROS_PER_DAY = 86_400_000_000


def orders_under_way(orders: DataFrame) -> DataFrame:
    """``(moment, started, ended, under_way)``: how many orders are under way from each moment on.

    An order is under way from its purchase until its delivery, or for good if it has none.
    There is a row for each different moment at which orders start or end, even if as many
    do both.  Left out are canceled and unavailable orders, delivered ones without a
    delivery time and those delivered no later than bought; a missing status counts.
    """
    bought, delivered, status = (F.col(c) for c in ("order_purchase_ts", "order_delivered_customer_ts", "order_status"))
    never_sent = F.coalesce(status.isin("canceled", "unavailable"), F.lit(False))
    time_lost = F.coalesce(status == "delivered", F.lit(False)) & delivered.isNull()
    counted = orders.where(~never_sent & ~time_lost & (delivered.isNull() | (delivered > bought)))
    both = F.array(
        F.struct(bought.alias("moment"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(delivered.alias("moment"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    moments = (
        counted.select(F.inline(both)).where("moment IS NOT NULL")
        .groupBy("moment").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    swept = in_sequence(moments, [], ["moment"], F.col("started") - F.col("ended"))
    return swept.select("moment", "started", "ended", F.col("running").alias("under_way"))


def product_price_changes(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each sale of a product beside the price of the same product's sale before, NULL for its first.

    Sales are in the order of purchase time, then order and line.  Repeated lines count
    once; lines without a product or of an unknown order are left out.
    """
    lines = order_items.where("product_id IS NOT NULL").select("order_id", "order_item_id", "product_id", "price").distinct()
    sales = lines.join(orders.select("order_id", F.col("order_purchase_ts").alias("sold_ts")), "order_id")
    followed = in_sequence(sales, ["product_id"], ["sold_ts", "order_id", "order_item_id"], carry=["price", "sold_ts"])
    return followed.select(
        "order_id", "order_item_id", "product_id", "price", "sold_ts", F.col("previous.price").alias("previous_price"),
        F.col("previous.sold_ts").alias("previous_sold_ts"),
        (F.col("price") - F.col("previous.price")).cast("decimal(13,2)").alias("price_change"),
    )


def _full_days(start: Column, end: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / _MICROS_PER_DAY).cast("int")


def reorder_waiting_curve(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """``(order_number, days, at_risk, reordered, still_waiting)``: the share of people who haven't ordered again.

    The wait after a person's first, second, ... order ends with their next one.  Who hasn't
    ordered again is still waiting at the time of the last order of all: such a wait counts
    among those ``at_risk`` of ending for as long as it has lasted, and never as ended (the
    Kaplan-Meier estimate).  There is a row for each number of full days after which a
    wait of that order number ended.
    """
    placed = customer_orders(dim_customers, fct_orders).select("customer_unique_id", "order_id", "order_purchase_ts")
    numbered = in_sequence(placed, ["customer_unique_id"], ["order_purchase_ts", "order_id"], carry=["order_purchase_ts"])
    # Taken as text, since a Python time would come back with a time zone.
    latest = F.lit(numbered.agg(F.max("order_purchase_ts").cast("string")).first()[0]).cast("timestamp_ntz")
    bought, before, number = F.col("order_purchase_ts"), F.col("previous.order_purchase_ts"), F.col("running")

    def wait(number: Column, days: Column, ended: int, waiting: int) -> Column:
        return F.struct(
            number.cast("int").alias("order_number"), days.alias("days"), F.lit(ended).alias("ended"), F.lit(waiting).alias("open")
        )

    # Every order opens a wait that lasts until now; one that follows another closes that one's instead.
    closed = F.array(wait(number - 1, _full_days(before, bought), 1, 0), wait(number - 1, _full_days(before, latest), 0, -1))
    waits = F.concat(F.array(wait(number, _full_days(bought, latest), 0, 1)), F.when(before.isNotNull(), closed).otherwise(F.array().cast(
        "array<struct<order_number:int,days:int,ended:int,open:int>>"
    )))
    lengths = numbered.select(F.inline(waits)).groupBy("order_number", "days").agg(
        F.sum("ended").alias("reordered"), F.sum(F.col("ended") + F.col("open")).alias("waits")
    )
    # One row for each length in days, so these windows stay small however many people there are.
    by_length = Window.partitionBy("order_number")
    at_risk = F.sum("waits").over(by_length.orderBy(F.desc("days")))
    ended = lengths.withColumn("at_risk", at_risk).where("reordered > 0")
    left = F.product(1 - F.col("reordered") / F.col("at_risk")).over(by_length.orderBy("days"))
    return ended.select("order_number", "days", "at_risk", "reordered", left.alias("still_waiting"))


def person_location_history(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Where each person's orders went, from when to when: one row for each run of orders to the same zip prefix.

    Prefixes are filled up with zeros to five characters.  City and state are those of the
    run's last order.  ``valid_to`` is when the next run begins, NULL for the last.
    """
    zip_code = F.col("customer_zip_code_prefix")
    placed = customer_orders(dim_customers, fct_orders).select(
        "customer_unique_id", "order_id", "order_purchase_ts", "customer_city", "customer_state",
        F.when(F.char_length(zip_code) < 5, F.lpad(zip_code, 5, "0")).otherwise(zip_code).alias("zip_code_prefix"),
    )
    person, order = ["customer_unique_id"], ["order_purchase_ts", "order_id"]
    beside = in_sequence(placed, person, order, carry=["zip_code_prefix"])
    moved = F.col("previous").isNull() | ~F.col("zip_code_prefix").eqNullSafe(F.col("previous.zip_code_prefix"))
    runs = in_sequence(beside.select(*placed.columns, moved.cast("int").alias("moved")), person, order, F.col("moved"))
    last = F.max(F.struct(*order, "customer_city", "customer_state"))
    versions = runs.groupBy("customer_unique_id", F.col("running").cast("int").alias("version")).agg(
        F.first("zip_code_prefix").alias("zip_code_prefix"), last.alias("last"),
        F.min("order_purchase_ts").alias("valid_from"), F.count(F.lit(1)).alias("orders"),
    )
    following = versions.select("customer_unique_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["customer_unique_id", "version"], "left").select(
        "customer_unique_id", "version", "zip_code_prefix", "last.customer_city", "last.customer_state",
        "valid_from", "valid_to", "orders",
    )
