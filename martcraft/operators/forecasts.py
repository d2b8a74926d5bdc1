"""Forecasts that learn only from what was known at a point in time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcraft.functions import elapsed_days
from martcraft.session import checkpoint_root

# A state's typical delivery time counts as much as that of so many orders from everywhere.
PRIOR_ORDERS = 20
WEEKS_AHEAD = 4
# Spans of weeks whose mean may be the forecast of a category's sales, and weeks they are tried on.
WEEKS_BACK = (2, 4, 8, 13, 26, 52)
TRIALS = 26
_FACTORS = ["promised_days", "promised_log", "slack", "slack_log", "same_state", "lines"]


def two_months_before(orders: DataFrame) -> str | None:
    """Midnight on the first day of the month two calendar months before the latest purchase; None without any."""
    month = F.add_months(F.trunc(F.max("order_purchase_ts").cast("date"), "month"), -2)
    return orders.agg(month.cast("string")).first()[0]


def late_delivery_risk(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, sellers: DataFrame, cutoff: str | None = None
) -> DataFrame:
    """``(order_id, late_probability, late)``: how likely each order since ``cutoff`` is to arrive after its estimate.

    The forecast uses what is known when an order is placed: how many days its estimate
    allows, how that compares to the usual delivery time to the buyer's state, how many
    lines it has and how many of those come from the buyer's state.  A logistic regression
    weighs them.  It learns from orders bought and delivered before the cutoff whose
    estimate had passed by then, and so do the usual delivery times; later news about any
    order changes nothing.  ``late`` is what happened, NULL while a time is missing.

    An order without an estimate gets the average chance.  If no order, or every one, was
    late before the cutoff, that share is the forecast for all; without any to learn from
    it is one half.  The default cutoff is ``two_months_before`` the latest purchase.
    """
    checkpoint_root(orders.sparkSession)
    start = F.lit(cutoff or two_months_before(orders)).cast("timestamp_ntz")
    bought, delivered, estimate = (
        F.col(c) for c in ("order_purchase_ts", "order_delivered_customer_ts", "order_estimated_delivery_ts")
    )
    buyers = customers.select("customer_id", F.col("customer_state").alias("state"))
    line_states = order_items.select("order_id", "order_item_id", "seller_id").distinct().join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    ).groupBy("order_id", "seller_state").agg(F.count(F.lit(1)).alias("lines"))
    placed = orders.select(
        "order_id", "customer_id", (bought < start).alias("earlier"), (delivered > estimate).alias("late"),
        elapsed_days(bought, estimate).alias("promised_days"),
        F.when((bought < start) & (delivered < start), elapsed_days(bought, delivered)).alias("known_days"),
        ((bought < start) & (delivered < start) & (estimate < start)).alias("known"),
    ).join(buyers, "customer_id", "left")
    near = F.sum(F.when(F.col("seller_state") == F.col("state"), F.col("lines")).otherwise(0))
    from_where = placed.select("order_id", "state").join(line_states, "order_id").groupBy("order_id").agg(
        F.sum("lines").alias("lines"), (near / F.sum("lines")).alias("same_state")
    )
    known = placed.join(from_where, "order_id", "left").checkpoint()

    overall = known.agg(F.avg("known_days"), F.avg("promised_days")).first()
    usual_days, usual_promise = (F.lit(float(v or 1)) for v in overall)
    usual = known.groupBy("state").agg(
        ((F.sum(F.coalesce("known_days", F.lit(0.0))) + usual_days * PRIOR_ORDERS) / (F.count("known_days") + PRIOR_ORDERS)).alias("usual")
    ).select(F.col("state").alias("to_state"), "usual")
    promised = F.coalesce("promised_days", usual_promise)
    factors = known.join(usual, F.col("state").eqNullSafe(F.col("to_state")), "left").select(
        "order_id", "earlier", "late", "known", F.col("promised_days").isNull().alias("no_estimate"),
        promised.alias("promised_days"), F.log(F.greatest(promised, F.lit(0.5))).alias("promised_log"),
        (promised - F.col("usual")).alias("slack"),
        F.log(F.greatest(promised, F.lit(0.5)) / F.greatest("usual", F.lit(0.5))).alias("slack_log"),
        F.coalesce("same_state", F.lit(0.0)).alias("same_state"), F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
    )
    table = VectorAssembler(inputCols=_FACTORS, outputCol="factors").transform(factors).checkpoint()
    past = table.where("known").select("factors", F.col("late").cast("double").alias("label"))
    orders_known, share = past.agg(F.count(F.lit(1)), F.avg("label")).first()
    ahead = table.where("NOT earlier")
    if not orders_known or share in (0.0, 1.0):
        return ahead.select("order_id", F.lit(0.5 if share is None else share).alias("late_probability"), "late")
    model = LogisticRegression(featuresCol="factors", labelCol="label", regParam=0.001).fit(past)
    chance = vector_to_array(F.col("probability"))[1]
    return model.transform(ahead).select(
        "order_id", F.when(F.col("no_estimate"), F.lit(share)).otherwise(chance).alias("late_probability"), "late"
    )


def four_weeks_before(orders: DataFrame) -> str | None:
    """Midnight 28 days before the day of the latest purchase; None without any."""
    return orders.agg(F.date_sub(F.max("order_purchase_ts").cast("date"), 7 * WEEKS_AHEAD).cast("string")).first()[0]


def category_demand_forecast(
    orders: DataFrame, order_items: DataFrame, dim_products: DataFrame, cutoff: str | None = None
) -> DataFrame:
    """``(product_category, week_start, lines, forecast_lines)``: sales in each of the four weeks from ``cutoff``.

    The forecast is a category's mean weekly sales over its last weeks before the cutoff.
    How many weeks is learnt from the past: each choice in ``WEEKS_BACK`` forecasts the four
    weeks that followed each of the last ``TRIALS`` weeks, and the one with the least error
    over all categories is taken.  Short spans follow changes, long ones ignore chance.

    ``lines`` is what was sold, 0 for weeks still to come.  Categories without a sale before
    the cutoff are left out, repeated lines count once, and lines of an unknown order or
    product don't count.  The default cutoff is ``four_weeks_before`` the latest purchase.
    """
    checkpoint_root(orders.sparkSession)
    start = F.lit(cutoff or four_weeks_before(orders)).cast("date")
    week = F.floor(F.date_diff(F.col("order_purchase_ts").cast("date"), start) / 7).cast("int")
    sold = (
        order_items.select("order_id", "order_item_id", "product_id").distinct()
        .join(orders.select("order_id", week.alias("week")), "order_id")
        .join(dim_products.select("product_id", "product_category"), "product_id")
        .where(F.col("week") < WEEKS_AHEAD)
        .groupBy("product_category", "week").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    )
    # From here on there is one row for each category and week, so windows stay small.
    weeks = sold.where("week < 0").groupBy("product_category").agg(F.explode(F.sequence(F.min("week"), F.lit(-1))).alias("week"))
    category = Window.partitionBy("product_category").orderBy("week")
    past = weeks.join(sold, ["product_category", "week"], "left").fillna(0, ["lines"]).select(
        "product_category", "week", *[F.lead("lines", ahead).over(category).alias(f"next_{ahead}") for ahead in range(1, WEEKS_AHEAD + 1)],
        *[F.avg("lines").over(category.rowsBetween(1 - back, 0)).alias(f"mean_{back}") for back in WEEKS_BACK],
    ).checkpoint()
    tried = past.where(F.col("week").between(-TRIALS - WEEKS_AHEAD, -1 - WEEKS_AHEAD))
    missed = tried.agg(*[
        F.sum(sum((F.abs(F.col(f"next_{ahead}") - F.col(f"mean_{back}")) for ahead in range(1, WEEKS_AHEAD + 1)), F.lit(0.0)))
        for back in WEEKS_BACK
    ]).first()
    best = min(zip(missed, WEEKS_BACK))[1] if missed[0] is not None else WEEKS_BACK[0]
    ahead = past.where("week = -1").select(
        "product_category", F.col(f"mean_{best}").alias("forecast_lines"), F.explode(F.sequence(F.lit(0), F.lit(WEEKS_AHEAD - 1))).alias("week")
    )
    return ahead.join(sold, ["product_category", "week"], "left").select(
        "product_category", F.date_add(start, F.col("week") * 7).alias("week_start"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "forecast_lines",
    )
