"""Analyses to act on in marketing: whom to win back or reward, and what to offer together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.functions import elapsed_days, month_start
from martcraft.operators.quantiles import rows_below
from martcraft.session import checkpoint_root


def customer_rfm_scores(dim_customers_unique: DataFrame) -> DataFrame:
    """Every person's recency, frequency and value of orders, each scored from 1 to 5.

    A score is 1 plus five times the share of people who do strictly worse, rounded
    down, so 5 is best and equal values score alike.  People without a value have no
    score and don't count for the others.
    """
    checkpoint_root(dim_customers_unique.sparkSession)
    people = dim_customers_unique.select(
        "customer_unique_id", "last_order_ts", "total_orders", "lifetime_payment_total"
    ).checkpoint()
    # Taken as text, since a Python time would come back with a time zone.
    latest = F.lit(people.agg(F.max("last_order_ts").cast("string")).first()[0]).cast("timestamp_ntz")
    scored = people
    for column, score in (
        ("last_order_ts", "recency_score"),
        ("total_orders", "frequency_score"),
        ("lifetime_payment_total", "monetary_score"),
    ):
        worse, persons = rows_below(people, column)
        scores = worse.select(
            F.col("value").alias("_value"), F.expr(f"int(1 + 5 * below DIV {max(persons, 1)})").alias(score)
        )
        scored = scored.join(scores, F.col(column) == F.col("_value"), "left").drop("_value")
    return scored.select(
        "customer_unique_id", elapsed_days("last_order_ts", latest).alias("recency_days"), "total_orders",
        "lifetime_payment_total", "recency_score", "frequency_score", "monetary_score",
    )


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance (``lift``).

    An order counts once for a product, whatever the quantity.  ``lift`` is the number
    of shared orders over the number expected if products were bought independently.
    """
    checkpoint_root(order_lines.sparkSession)
    baskets = (
        order_lines.where("order_id IS NOT NULL AND product_id IS NOT NULL")
        .select("order_id", "product_id").distinct().checkpoint()
    )
    n_baskets = baskets.agg(F.count_distinct("order_id")).first()[0]
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        first.join(second, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders").cast("double") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def fair_seller_ranking(scorecard: DataFrame) -> DataFrame:
    """Sellers ranked by on-time rate, each rate drawn towards the overall one, the more so the fewer lines it rests on.

    How strongly depends on how much sellers truly differ: the spread of their rates beyond
    what chance alone gives for their numbers of lines (an empirical Bayes estimate).  If
    there is none, all are equal.  Sellers whose rates agree to nine decimals share a rank.
    """
    checkpoint_root(scorecard.sparkSession)
    sellers = scorecard.select("seller_id", "line_rows", "on_time_rate").checkpoint()
    n, r = F.col("line_rows").cast("double"), F.col("on_time_rate")
    count, lines, squares, mean = sellers.agg(F.count(F.lit(1)), F.sum(n), F.sum(n * n), F.sum(n * r) / F.sum(n)).first()
    if not count:
        return sellers.select("*", r.alias("fair_rate"), F.lit(1).cast("long").alias("rank"))
    chance = mean * (1 - mean)
    spread, room = sellers.agg(F.sum(n * (r - mean) * (r - mean))).first()[0], lines - squares / lines
    differ = max(0.0, (spread - (count - 1) * chance) / room) if room > 0 else 0.0
    fair = mean + (r - mean) * differ / (differ + chance / n) if differ else F.lit(mean)
    rated = sellers.withColumn("fair_rate", fair).withColumn("_order", -F.round("fair_rate", 9))
    better, _ = rows_below(rated, "_order")
    return rated.join(better, F.col("_order") == F.col("value")).select(
        "seller_id", "line_rows", "on_time_rate", "fair_rate", (F.col("below") + 1).alias("rank")
    )


def unusual_category_months(orders: DataFrame, order_items: DataFrame, dim_products: DataFrame, limit: float = 3.5) -> DataFrame:
    """``(product_category, month, lines, score, unusual)``: how far each month's sales are from trend and season.

    Sales are taken as logarithms.  The trend is their mean over the months from six before
    to six after, the season the median distance from it in the same month of other years.
    What is left, over the usual size of such rests, is the score; beyond ``limit`` a month
    is unusual.  Medians keep odd months from hiding themselves.  Without another year, or
    where a category never strays, there is no score.
    """
    checkpoint_root(orders.sparkSession)
    lines = order_items.select("order_id", "order_item_id", "product_id").distinct()
    sold = (
        lines.join(orders.select("order_id", month_start("order_purchase_ts").alias("month")), "order_id")
        .join(dim_products.select("product_id", "product_category"), "product_id")
        .groupBy("product_category", "month").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    )
    month = month_start("order_purchase_ts").cast("string")
    first, last = orders.agg(F.min(month), F.max(month)).first()
    months = F.expr(f"sequence(date'{first}', date'{last}', interval 1 month)") if first else F.array().cast("array<date>")
    # From here on there is one row for each category and month, so windows stay small.
    calendar = sold.select("product_category").distinct().withColumn("month", F.explode(months))
    category = Window.partitionBy("product_category")
    number = F.year("month") * 12 + F.month("month")
    v = F.log1p(F.col("lines"))
    detrended = calendar.join(sold, ["product_category", "month"], "left").fillna(0, ["lines"]).withColumn(
        "off_trend", v - F.avg(v).over(category.orderBy(number).rangeBetween(-6, 6))
    )
    same_month = F.collect_list(F.struct("month", "off_trend")).over(Window.partitionBy("product_category", F.month("month")))
    others = F.transform(F.filter(same_month, lambda o: o["month"] != F.col("month")), lambda o: o["off_trend"])
    seasonal = detrended.withColumn("others", F.array_sort(others))
    low, high = (F.try_element_at("others", F.floor((F.size("others") + i) / 2).cast("int")) for i in (1, 2))
    rested = seasonal.withColumn("rest", F.when(F.size("others") > 0, F.col("off_trend") - (low + high) / 2))
    spread = F.median(F.abs("rest")).over(category)
    scored = rested.withColumn("spread", spread).withColumn(
        "score", F.when(F.col("spread") >= 1e-9, F.round(0.6745 * F.col("rest") / F.col("spread"), 6))
    )
    return scored.select(
        "product_category", "month", "lines", "score", F.coalesce(F.abs("score") > limit, F.lit(False)).alias("unusual")
    )
