"""The star schema: four dimensions and four facts.

Grains:
  dim_customers         one row per buyer record (per order), not de-duplicated
  dim_sellers           one row per seller
  dim_products          one row per product, category mapped to a clean name and group
  fct_orders            one row per order, with line, payment and review rollups
  fct_order_items       one row per order line, repeats kept
  fct_payments          one row per payment, repeats kept
  fct_reviews           one row per review and order, repeats kept
  dim_customers_unique  one row per person (customer_unique_id) with at least one order

Child tables are aggregated per order *before* they meet the order table, so lines,
payments and reviews never fan out against each other.  All rollups are partial
(map-side) aggregates, which keeps a hot order, seller or person from landing
whole in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.functions import (
    composite_key,
    elapsed_days,
    elapsed_hours,
    non_empty,
    on_time_flag,
    sentiment,
    short_id,
    text_id,
)

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_ts", "order_approved_ts",
    "order_delivered_carrier_ts", "order_delivered_customer_ts", "order_estimated_delivery_ts",
)

FCT_ORDERS_COLUMNS = ORDER_COLUMNS + (
    "hours_to_approval", "days_to_delivery", "days_late_vs_estimate", "delivered_on_time",
    "item_count", "distinct_product_count", "distinct_seller_count", "items_subtotal",
    "freight_total", "payment_count", "payment_total", "max_installments",
    "avg_review_score", "latest_review_score", "review_count",
)

_IDS = ("order_id", "customer_id", "product_id", "seller_id", "review_id")


def _short_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({c: short_id(c) for c in _IDS if c in df.columns})


def _text_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({c: text_id(c) for c in _IDS if c in df.columns})


def dim_customers(customers: DataFrame) -> DataFrame:
    """Buyer records at per-order grain; values unchanged, repeats kept."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller row: id, zip prefix, city, state."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_products(products: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Products with a clean category name and group, and their volume.

    The raw category matches the lookup key exactly (case and spaces matter), but
    NULL and the empty string count as one key, so both find the lookup row whose
    key is NULL.  No match gives ``'Unknown'`` for both name and group.
    """
    lookup = category_lookup.select(
        F.coalesce(F.col("product_category_raw"), F.lit("")).alias("_lookup_key"),
        F.col("category_clean"),
        F.col("category_group"),
    )
    p = products.withColumn("_lookup_key", F.coalesce(F.col("product_category"), F.lit("")))
    joined = p.join(lookup, "_lookup_key", "left")
    volume = (
        F.col("product_length_cm").cast("bigint")
        * F.col("product_height_cm").cast("bigint")
        * F.col("product_width_cm").cast("bigint")
    )
    return joined.select(
        "product_id",
        F.col("product_category").alias("product_category_raw"),
        F.coalesce(F.col("category_clean"), F.lit("Unknown")).alias("product_category"),
        F.coalesce(F.col("category_group"), F.lit("Unknown")).alias("category_group"),
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        volume.alias("product_volume_cm3"),
    )


def order_line_rollup(items: DataFrame) -> DataFrame:
    """Per order: line count (repeats counted), distinct products and sellers, sums.

    Products and sellers are counted apart from the sums: two distinct counts in one
    aggregate would move every line three times, with room for all results each time.
    """
    rollup = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("items_subtotal"),
        F.sum("freight_value").alias("freight_total"),
    )
    for column, name in (("product_id", "distinct_product_count"), ("seller_id", "distinct_seller_count")):
        distinct = items.where(F.col(column).isNotNull()).select("order_id", column).distinct()
        rollup = rollup.join(distinct.groupBy("order_id").agg(F.count(F.lit(1)).alias(name)), "order_id", "left")
    zero = F.lit(0).cast("bigint")
    return rollup.select(
        "order_id", "item_count", F.coalesce("distinct_product_count", zero).alias("distinct_product_count"),
        F.coalesce("distinct_seller_count", zero).alias("distinct_seller_count"), "items_subtotal", "freight_total",
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: payment count, total value and the largest installment plan."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").alias("payment_total"),
        F.max("payment_installments").alias("max_installments"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean score, the maximum score (kept under its historical name
    ``latest_review_score``) and the review count."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.max("review_score").alias("latest_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


def fct_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per order with delivery timings and line, payment and review rollups.

    Elapsed values are signed fractional hours or days.  ``delivered_on_time`` is
    NULL without a delivery time and false when the estimate is missing.  Orders
    with no child rows get zero counts and NULL sums, maxima and means; child rows
    whose order is unknown are ignored.  The three rollups and the order table are
    all hash-partitioned on ``order_id``, so the three joins run in one stage
    without further shuffles.
    """
    o = orders.select(*ORDER_COLUMNS)
    joined = (
        o.join(order_line_rollup(items), "order_id", "left")
        .join(payment_rollup(payments), "order_id", "left")
        .join(review_rollup(reviews), "order_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *ORDER_COLUMNS,
        elapsed_hours("order_purchase_ts", "order_approved_ts").alias("hours_to_approval"),
        elapsed_days("order_purchase_ts", "order_delivered_customer_ts").alias("days_to_delivery"),
        elapsed_days("order_estimated_delivery_ts", "order_delivered_customer_ts").alias(
            "days_late_vs_estimate"
        ),
        on_time_flag("order_delivered_customer_ts", "order_estimated_delivery_ts").alias(
            "delivered_on_time"
        ),
        F.coalesce("item_count", zero).alias("item_count"),
        F.coalesce("distinct_product_count", zero).alias("distinct_product_count"),
        F.coalesce("distinct_seller_count", zero).alias("distinct_seller_count"),
        "items_subtotal",
        "freight_total",
        F.coalesce("payment_count", zero).alias("payment_count"),
        "payment_total",
        "max_installments",
        "avg_review_score",
        "latest_review_score",
        F.coalesce("review_count", zero).alias("review_count"),
    )


def fct_orders_to_store(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """The rows of ``fct_orders``, with ids moved in their short form.

    Reports that go on to join or group by order use ``fct_orders``, since Spark knows
    that its rows are dealt out by ``order_id`` already.
    """
    return _text_ids(fct_orders(*[_short_ids(df) for df in (orders, items, payments, reviews)]))


def order_lines(items: DataFrame, *context: str) -> DataFrame:
    """What the order-line fact takes from the lines alone: key, ids, price, freight and total.

    Reports that need no order context read this, which spares them the join to orders.
    ``context`` names further columns to keep.
    """
    return items.select(
        composite_key("order_id", "order_item_id").alias("order_item_key"), "order_id", "order_item_id",
        "product_id", "seller_id", "shipping_limit_ts", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("item_total"), *context,
    )


def order_payments(payments: DataFrame, *context: str) -> DataFrame:
    """What the payment fact takes from the payments alone, the installment flag included."""
    return payments.select(
        composite_key("order_id", "payment_sequential").alias("payment_key"), "order_id", "payment_sequential",
        "payment_type", "payment_installments", "payment_value",
        F.coalesce(F.col("payment_installments") > 1, F.lit(False)).alias("is_installment_plan"), *context,
    )


def order_reviews(reviews: DataFrame, *context: str) -> DataFrame:
    """What the review fact takes from the reviews alone: key, score, sentiment, title and response time."""
    return reviews.select(
        composite_key("review_id", "order_id").alias("review_key"), "review_id", "order_id", "review_score",
        sentiment("review_score").alias("review_sentiment"), "review_comment_title",
        non_empty("review_comment_title").alias("has_comment_title"), "review_creation_ts", "review_answer_ts",
        elapsed_hours("review_creation_ts", "review_answer_ts").alias("hours_to_response"), *context,
    )


def _with_order(rows: DataFrame, orders: DataFrame, context: tuple[str, ...]) -> DataFrame:
    """``rows`` with the ``context`` columns of their order, NULL where it is missing.

    What is joined is kept narrow: ids in their short form, and nothing that can be
    worked out from the rows afterwards.
    """
    ctx = _short_ids(orders.select("order_id", *context))
    return _text_ids(_short_ids(rows).join(ctx, "order_id", "left"))


def fct_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order line (repeats kept) with order context and line total.

    Lines whose order is missing keep NULL context.  ``item_total`` is price plus
    freight, NULL if either is.
    """
    context = ("customer_id", "order_status", "order_purchase_ts")
    j = order_lines(_with_order(items, orders, context), *context)
    return j.select(
        "order_item_key",
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_status",
        "order_purchase_ts",
        "shipping_limit_ts",
        "price",
        "freight_value",
        "item_total",
    )


def fct_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per payment (repeats kept) with order context and an installment flag.

    ``is_installment_plan`` is true for more than one installment and false
    otherwise, including NULL and 0 installments.
    """
    context = ("customer_id", "order_status", "order_purchase_ts")
    j = order_payments(_with_order(payments, orders, context), *context)
    return j.select(
        "payment_key",
        "order_id",
        "payment_sequential",
        "customer_id",
        "order_status",
        "order_purchase_ts",
        "payment_type",
        "payment_installments",
        "payment_value",
        "is_installment_plan",
    )


def fct_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per review and order (repeats kept) with sentiment and timings.

    A blank title (``' '``) counts as a title; NULL and ``''`` do not.
    ``days_after_delivery`` is negative for reviews written before delivery.
    """
    context = ("customer_id", "order_status", "order_delivered_customer_ts")
    j = order_reviews(_with_order(reviews, orders, context), *context)
    return j.select(
        "review_key",
        "review_id",
        "order_id",
        "customer_id",
        "order_status",
        "review_score",
        "review_sentiment",
        "review_comment_title",
        "has_comment_title",
        "review_creation_ts",
        "review_answer_ts",
        "hours_to_response",
        elapsed_days("order_delivered_customer_ts", "review_creation_ts").alias(
            "days_after_delivery"
        ),
    )


def customer_orders(dim_customers_df: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """Orders paired with their buyer record; orders without one drop (inner join)."""
    return fct_orders_df.join(dim_customers_df, "customer_id", "inner")


def dim_customers_unique(dim_customers_df: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """One row per person with lifetime orders, value, activity span and latest location.

    The latest location comes from the order with the latest purchase time (NULL
    times last, a tie going to the greatest order id), its values even if NULL.
    It is one ``max`` over a struct whose leading fields are the ordering key: a
    partial aggregate, so a person with very many orders never has their rows
    gathered in one place.
    """
    people = dim_customers_df.withColumn("customer_unique_id", short_id("customer_unique_id"))
    j = customer_orders(_short_ids(people), _short_ids(fct_orders_df))
    latest = F.max(
        F.struct(
            F.col("order_purchase_ts").isNotNull().alias("has_ts"),
            F.col("order_purchase_ts").alias("ts"),
            text_id("order_id").alias("oid"),
            F.col("customer_state").alias("state"),
            F.col("customer_city").alias("city"),
            F.col("customer_zip_code_prefix").alias("zip"),
        )
    )
    agg = j.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
        F.min("order_purchase_ts").alias("first_order_ts"),
        F.max("order_purchase_ts").alias("last_order_ts"),
        F.sum("item_count").alias("lifetime_item_count"),
        F.sum("items_subtotal").alias("lifetime_items_subtotal"),
        F.sum("freight_total").alias("lifetime_freight_total"),
        F.sum("payment_total").alias("lifetime_payment_total"),
        latest.alias("_latest"),
        # There are few states, so the set stays small; a second distinct count would move every row three times.
        F.size(F.collect_set("customer_state")).cast("bigint").alias("distinct_states_ordered_from"),
    )
    return agg.select(
        text_id("customer_unique_id").alias("customer_unique_id"),
        "total_orders",
        "delivered_orders",
        "canceled_orders",
        "first_order_ts",
        "last_order_ts",
        elapsed_days("first_order_ts", "last_order_ts").alias("days_active"),
        "lifetime_item_count",
        "lifetime_items_subtotal",
        "lifetime_freight_total",
        "lifetime_payment_total",
        F.col("_latest.state").alias("latest_customer_state"),
        F.col("_latest.city").alias("latest_customer_city"),
        F.col("_latest.zip").alias("latest_customer_zip_code_prefix"),
        "distinct_states_ordered_from",
    )
