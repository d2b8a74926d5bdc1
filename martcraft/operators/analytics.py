"""Further analyses over the marts: categories, reviews, payments, retention.

These follow the same conventions as the dashboard reports: sums over nothing
are 0, NULL group keys drop unless stated, and each is a distributed aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft.functions import month_start, pct_of, rate, sentiment
from martcraft.operators.marts import customer_orders
from martcraft.operators.ranking import rank_within_groups
from martcraft.operators.reports import late_band_columns

_REVENUE = T.DecimalType(32, 2)


def category_review_scores(
    fct_order_items: DataFrame, dim_products: DataFrame, fct_orders: DataFrame
) -> DataFrame:
    """Mean order review score per product category, each order weighing once per category.

    Lines are reduced to distinct (category, group, order) triples before the
    order scores are attached, so an order with many lines of one category is not
    over-weighted.
    """
    p = dim_products.select("product_id", "product_category", "category_group")
    triples = (
        fct_order_items.select("product_id", "order_id")
        .join(p, "product_id", "inner")
        .select("product_category", "category_group", "order_id")
        .distinct()
    )
    scored = triples.join(fct_orders.select("order_id", "avg_review_score"), "order_id", "left")
    return scored.groupBy("product_category", "category_group").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("avg_review_score").alias("reviewed_orders"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )


def lateness_review_sentiment(fct_reviews: DataFrame, delivered: DataFrame) -> DataFrame:
    """Review counts per delivery lateness band and review sentiment.

    Reviews pair with delivered orders (unpaired reviews drop, repeated review rows
    count); a NULL sentiment is its own group.
    """
    d = delivered.select("order_id", "days_late_vs_estimate")
    j = fct_reviews.select("order_id", "review_sentiment").join(d, "order_id", "inner")
    return (
        j.where(F.col("days_late_vs_estimate").isNotNull())
        .select(*late_band_columns(), "review_sentiment")
        .groupBy("bucket", "bucket_order", "review_sentiment")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def state_monthly_revenue(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Non-canceled orders and payment revenue per purchase month and customer state."""
    kept = fct_orders.where(
        F.col("order_purchase_ts").isNotNull()
        & ~F.col("order_status").eqNullSafe(F.lit("canceled"))
    ).select("customer_id", "order_purchase_ts", "payment_total")
    j = kept.join(dim_customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return (
        j.where(F.col("customer_state").isNotNull())
        .groupBy(month_start("order_purchase_ts").alias("month"), "customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("payment_total"), F.lit(0)).cast(_REVENUE).alias("revenue"),
        )
    )


def payment_type_mix(fct_payments: DataFrame) -> DataFrame:
    """Per payment type (as given): payments, orders, value, value share, mean
    installments and the share of payments on an installment plan.

    The share of the grand total uses a window over the per-type rows, a handful
    of rows after the aggregate.
    """
    per_type = fct_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
        rate("is_installment_plan").alias("installment_plan_share"),
    )
    grand = F.sum("total_value").over(Window.partitionBy())
    return per_type.select(
        "payment_type",
        "payments",
        "orders",
        "total_value",
        F.when(grand != 0, pct_of("total_value", grand)).alias("value_share_pct"),
        "avg_installments",
        "installment_plan_share",
    )


def repeat_purchase_distribution(dim_customers_unique: DataFrame) -> DataFrame:
    """How many people placed one, two, three or more orders, with shares."""
    per_count = dim_customers_unique.groupBy("total_orders").agg(F.count(F.lit(1)).alias("persons"))
    everyone = F.sum("persons").over(Window.partitionBy())
    return per_count.select("total_orders", "persons", pct_of("persons", everyone).alias("share_pct"))


def monthly_cohort_retention(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """People by first purchase month, and how many of them order in each later month.

    Orders are first reduced to distinct (person, purchase month) pairs -- at most
    one row per person and calendar month however many orders a person places --
    and only then windowed per person to find the cohort, so no person's rows can
    swamp a task.
    """
    pairs = (
        customer_orders(dim_customers, fct_orders)
        .where(F.col("order_purchase_ts").isNotNull())
        .select("customer_unique_id", month_start("order_purchase_ts").alias("month"))
        .distinct()
    )
    with_cohort = pairs.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id"))
    )
    cells = with_cohort.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("persons"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("persons"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month",
        "months_since",
        "persons",
        size.alias("cohort_size"),
        (F.col("persons") / size).alias("retention"),
    )


def top_customers_by_value(dim_customers_unique: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` people with the highest lifetime payment total, ties to the lower id."""
    return (
        dim_customers_unique.where(F.col("lifetime_payment_total").isNotNull())
        .orderBy(F.col("lifetime_payment_total").desc(), "customer_unique_id")
        .limit(limit)
        .select(
            "customer_unique_id", "total_orders", "delivered_orders", "lifetime_payment_total",
            "latest_customer_state", "days_active",
        )
    )


def review_response_by_month(fct_reviews: DataFrame) -> DataFrame:
    """Per review creation month: reviews, titled share, mean response hours and the
    share of negative reviews among reviews with a sentiment."""
    return (
        fct_reviews.groupBy(month_start("review_creation_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            rate("has_comment_title").alias("titled_share"),
            F.avg("hours_to_response").alias("avg_hours_to_response"),
            F.try_divide(
                F.count_if(F.col("review_sentiment") == "negative").cast("double"),
                F.count("review_sentiment").cast("double"),
            ).alias("negative_share"),
        )
        .orderBy("month")
    )


def daily_review_sentiment(reviews: DataFrame) -> DataFrame:
    """Review rows per creation date and sentiment (a NULL sentiment is its own group).

    Takes the review fact or raw reviews (sentiment is then derived from the
    score); works on a batch or a streaming DataFrame alike.
    """
    sent = F.col("review_sentiment") if "review_sentiment" in reviews.columns else sentiment("review_score")
    return reviews.groupBy(
        F.to_date("review_creation_ts").alias("review_date"), sent.alias("review_sentiment")
    ).agg(F.count(F.lit(1)).alias("reviews"))


def mart_totals_reconciliation(
    fct_orders: DataFrame,
    fct_order_items: DataFrame,
    fct_payments: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Checks that the order fact's rollups agree with the line and payment facts.

    One row.  A line or payment is matched when its order id is in ``orders``.
    The laws: ``item_count_total = matched_line_rows``,
    ``items_subtotal_orders = items_subtotal_lines`` and
    ``payment_total_orders = payment_value_matched``.  The three sources are
    tagged and unioned so a single global aggregate computes every figure.
    """
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    ids = ids.withColumn("_matched", F.lit(True))

    def tagged(df: DataFrame, tag: str, value: str) -> DataFrame:
        j = df.select("order_id", F.col(value).alias("_value")).join(ids, "order_id", "left")
        return j.select(
            F.lit(tag).alias("_src"),
            F.lit(None).cast("bigint").alias("_count"),
            F.lit(None).cast("decimal(22,2)").alias("_sum1"),
            F.lit(None).cast("decimal(22,2)").alias("_sum2"),
            F.col("_value").cast("decimal(22,2)").alias("_value"),
            F.coalesce("_matched", F.lit(False)).alias("_matched"),
        )

    o = fct_orders.select(
        F.lit("orders").alias("_src"),
        F.col("item_count").alias("_count"),
        F.col("items_subtotal").alias("_sum1"),
        F.col("payment_total").alias("_sum2"),
        F.lit(None).cast("decimal(22,2)").alias("_value"),
        F.lit(True).alias("_matched"),
    )
    u = o.unionByName(tagged(fct_order_items, "lines", "price")).unionByName(
        tagged(fct_payments, "payments", "payment_value")
    )
    src = F.col("_src")
    m = F.col("_matched")

    def zero(c, t):
        return F.coalesce(c, F.lit(0)).cast(t)

    return u.agg(
        zero(F.sum(F.when(src == "orders", F.col("_count"))), "bigint").alias("item_count_total"),
        F.count_if((src == "lines") & m).alias("matched_line_rows"),
        F.count_if((src == "lines") & ~m).alias("unmatched_line_rows"),
        zero(F.sum(F.when(src == "orders", F.col("_sum1"))), "decimal(32,2)").alias("items_subtotal_orders"),
        zero(F.sum(F.when((src == "lines") & m, F.col("_value"))), "decimal(22,2)").alias(
            "items_subtotal_lines"
        ),
        zero(F.sum(F.when(src == "orders", F.col("_sum2"))), "decimal(32,2)").alias("payment_total_orders"),
        zero(F.sum(F.when((src == "payments") & m, F.col("_value"))), "decimal(22,2)").alias(
            "payment_value_matched"
        ),
        F.count_if((src == "payments") & ~m).alias("unmatched_payment_rows"),
    )


def monthly_delivery_trend(delivered: DataFrame) -> DataFrame:
    """Delivery performance per purchase month: volume, on-time rate, mean days, late orders."""
    return (
        delivered.groupBy(month_start("order_purchase_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rate("delivered_on_time").alias("on_time_rate"),
            F.avg("days_to_delivery").alias("avg_days"),
            F.count_if(F.col("days_late_vs_estimate") > 0).alias("late_orders"),
        )
        .orderBy("month")
    )


def seller_delivery_scorecard(
    fct_order_items: DataFrame, delivered: DataFrame, dim_sellers: DataFrame
) -> DataFrame:
    """Delivery performance of every seller with delivered orders, weighted by line.

    Lines pair with delivered orders (repeated lines count twice); the per-seller
    aggregate is computed before the seller's state is attached, so the join
    only sees one row per seller.
    """
    d = delivered.select("order_id", "delivered_on_time", "days_to_delivery")
    per_seller = (
        fct_order_items.select("order_id", "seller_id")
        .join(d, "order_id", "inner")
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("line_rows"),
            rate("delivered_on_time").alias("on_time_rate"),
            F.avg("days_to_delivery").alias("avg_days"),
        )
    )
    states = dim_sellers.select("seller_id", "seller_state")
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "orders", "line_rows", "on_time_rate", "avg_days"
    )


def freight_share_by_state(fct_order_items: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Freight against line value per purchase month and customer state.

    Lines pair with their buyer record through the order's ``customer_id``; lines
    with no purchase time or no known state drop.  ``freight_share`` is freight
    over price plus freight, NULL when both sum to 0.
    """
    states = dim_customers.select("customer_id", "customer_state")
    j = fct_order_items.select(
        "order_id", "customer_id", "order_purchase_ts", "price", "freight_value"
    ).join(states, "customer_id", "inner")
    agg = (
        j.where(F.col("order_purchase_ts").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy(month_start("order_purchase_ts").alias("month"), "customer_state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("price_total"),
            F.coalesce(F.sum("freight_value"), F.lit(0)).cast("decimal(22,2)").alias("freight_total"),
        )
    )
    denominator = F.col("price_total").cast("double") + F.col("freight_total").cast("double")
    return agg.withColumn(
        "freight_share", F.try_divide(F.col("freight_total").cast("double"), denominator)
    )


def category_delivery_lateness(
    fct_order_items: DataFrame, delivered: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Delivery performance per product category group, weighted by line.

    Lines pair with delivered orders and with their product (unknown products
    drop).  ``late_line_share`` is the share of lines with a known lateness that
    arrived after the estimate; ``avg_days_late`` averages lateness over lines
    with a known lateness (negative means early).
    """
    d = delivered.select("order_id", "delivered_on_time", "days_late_vs_estimate")
    p = dim_products.select("product_id", "category_group")
    j = (
        fct_order_items.select("order_id", "product_id")
        .join(d, "order_id", "inner")
        .join(p, "product_id", "inner")
    )
    late = F.col("days_late_vs_estimate")
    return j.groupBy("category_group").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        rate("delivered_on_time").alias("on_time_rate"),
        F.avg(late).alias("avg_days_late"),
        F.try_divide(F.count_if(late > 0).cast("double"), F.count(late).cast("double")).alias(
            "late_line_share"
        ),
    )


def installment_plan_mix(fct_payments: DataFrame) -> DataFrame:
    """Payments, orders and value per installment count (NULL is its own group)."""
    return fct_payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
    )


def review_text_by_score(reviews: DataFrame) -> DataFrame:
    """Per review score (NULL its own group): reviews, reviews with a message, and the
    mean message length in characters and in words, over whole messages.

    A message counts when it has a non-blank character; words are runs of
    non-space characters.  Reads the raw review table, which keeps the message.
    """
    msg = F.col("review_comment_message")
    stripped = F.regexp_replace(msg, r"^\s+|\s+$", "")
    has = msg.isNotNull() & (F.length(stripped) > 0)
    words = F.size(F.split(stripped, r"\s+"))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(has).alias("messages"),
        F.avg(F.when(has, F.length(msg))).alias("avg_message_chars"),
        F.avg(F.when(has, words)).alias("avg_message_words"),
    )


def repeat_rate_by_first_delivery(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Whether people order again, by how their first order was delivered.

    Orders pair with buyer records as for the person dimension; orders without a
    purchase time are left out.  A person's first order is the earliest purchase
    (a tie goes to the lowest order id); ``first_on_time`` is its
    ``delivered_on_time`` (NULL when it was not delivered).  ``repeat_persons``
    placed two or more distinct orders.  The first order is one ``min`` over a
    struct led by the purchase time, a partial aggregate per person.
    """
    people = dim_customers.select("customer_id", "customer_unique_id")
    pairs = (
        fct_orders.where(F.col("order_purchase_ts").isNotNull())
        .select("order_id", "customer_id", "order_purchase_ts", "delivered_on_time")
        .join(people, "customer_id", "inner")
    )
    per_person = pairs.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_ts", "order_id", "delivered_on_time")).alias("first"),
        F.count_distinct("order_id").alias("orders"),
    )
    return (
        per_person.groupBy(F.col("first.delivered_on_time").alias("first_on_time"))
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count_if(F.col("orders") >= 2).alias("repeat_persons"),
        )
        .withColumn("repeat_rate", F.col("repeat_persons") / F.col("persons"))
    )


def repeat_rate_by_first_review(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Whether people order again, by the review they left on their first order.

    A person's first order is the earliest purchase, also among orders of any status
    (a tie goes to the lowest order id; orders without a purchase time come last).  Of
    several reviews of that order the best score counts; ``first_review_sentiment`` is
    NULL if there is none with a score.  ``repeat_persons`` placed two or more orders.
    """
    people = dim_customers.select("customer_id", "customer_unique_id")
    orders = fct_orders.select("order_id", "customer_id", "order_purchase_ts", "latest_review_score")
    undated = F.col("order_purchase_ts").isNull().alias("undated")
    per_person = orders.join(people, "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.min(F.struct(undated, "order_purchase_ts", "order_id", "latest_review_score")).alias("first"),
        F.count_distinct("order_id").alias("orders"),
    )
    return (
        per_person.groupBy(sentiment("first.latest_review_score").alias("first_review_sentiment"))
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("orders") >= 2).alias("repeat_persons"))
        .withColumn("repeat_rate", F.col("repeat_persons") / F.col("persons"))
    )


def state_pair_delivery(
    fct_order_items: DataFrame, delivered: DataFrame, dim_sellers: DataFrame
) -> DataFrame:
    """Delivery days and on-time rate per (seller state, customer state), weighted by line.

    Lines pair with delivered orders (which carry the buyer's state) and with
    their seller; pairs with a NULL state on either side drop.  Lines are first
    reduced per (seller, order) so the seller lookup joins fewer rows.
    """
    d = delivered.select("order_id", "customer_state", "delivered_on_time", "days_to_delivery")
    per_seller_order = (
        fct_order_items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    j = per_seller_order.join(d, "order_id", "inner").join(
        dim_sellers.select("seller_id", "seller_state"), "seller_id", "inner"
    )
    j = j.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
    weight = F.col("lines").cast("double")
    return j.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        (F.sum(F.col("days_to_delivery") * weight) / F.sum(weight)).alias("avg_days"),
        (F.sum(F.col("delivered_on_time").cast("double") * weight) / F.sum(weight)).alias("on_time_rate"),
    )


def seller_revenue_concentration(fct_order_items: DataFrame) -> DataFrame:
    """How concentrated line revenue is among sellers, per purchase month.

    Over lines of orders that are not canceled (a NULL status is kept) with a
    purchase time, a seller and a price: ``sellers`` with revenue that month, ``revenue``
    (sum of price), ``hhi`` -- the Herfindahl index, the sum of squared seller
    shares (1 means one seller holds everything) -- and the largest seller's id
    and share (a tie goes to the lower seller id).  Two partial aggregates, per
    (month, seller) then per month, so no month's sellers are ever ranked or
    gathered in one place.
    """
    lines = fct_order_items.where(
        F.col("order_purchase_ts").isNotNull()
        & F.col("seller_id").isNotNull()
        & F.col("price").isNotNull()
        & ~F.col("order_status").eqNullSafe(F.lit("canceled"))
    )
    per_seller = lines.groupBy(
        month_start("order_purchase_ts").alias("month"), "seller_id"
    ).agg(F.sum("price").alias("seller_revenue"))
    r = F.col("seller_revenue").cast("double")
    per_month = per_seller.groupBy("month").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("seller_revenue").alias("revenue"),
        F.sum(r * r).alias("sum_sq"),
        F.min_by("seller_id", F.struct((-r).alias("neg"), F.col("seller_id"))).alias("top_seller_id"),
        F.max("seller_revenue").alias("top_revenue"),
    )
    total = F.col("revenue").cast("double")
    return per_month.select(
        "month",
        "sellers",
        F.col("revenue").cast("decimal(32,2)").alias("revenue"),
        F.try_divide(F.col("sum_sq"), total * total).alias("hhi"),
        "top_seller_id",
        F.try_divide(F.col("top_revenue").cast("double"), total).alias("top_seller_share"),
    ).orderBy("month")


def seller_revenue_top_share(
    fct_order_items: DataFrame, fractions: Sequence[float] = (0.01, 0.1, 0.5)
) -> DataFrame:
    """Share of each purchase month's line revenue held by its top sellers.

    Lines are taken as for ``seller_revenue_concentration``.  For each fraction f
    the top ceil(f x sellers) sellers of the month by revenue (ties to the lower
    seller id) are counted; ``top_1pct_share``, ``top_10pct_share`` and
    ``top_50pct_share`` are their revenue over the month's revenue.  Sellers are
    ranked with ``rank_within_groups``, so a month with very many sellers is
    never sorted in one task.
    """
    lines = fct_order_items.where(
        F.col("order_purchase_ts").isNotNull()
        & F.col("seller_id").isNotNull()
        & ~F.col("order_status").eqNullSafe(F.lit("canceled"))
    )
    per_seller = lines.groupBy(
        month_start("order_purchase_ts").alias("month"), "seller_id"
    ).agg(F.sum("price").alias("seller_revenue"))
    ranked = rank_within_groups(
        per_seller, ["month"], [F.col("seller_revenue").desc(), F.col("seller_id").asc()]
    )
    total = F.sum(F.col("seller_revenue").cast("double"))
    shares = []
    for f in fractions:
        # exact decimal arithmetic: 30 x 0.1 must give 3, not 3.0000000000000004
        cutoff = F.ceil(F.col("group_size") * F.lit(str(f)).cast("decimal(12,9)"))
        top = F.sum(F.when(F.col("group_rank") <= cutoff, F.col("seller_revenue").cast("double")))
        label = f"top_{f * 100:g}pct_share".replace(".", "_")
        shares.append(F.try_divide(F.coalesce(top, F.lit(0.0)), total).alias(label))
    return (
        ranked.groupBy("month")
        .agg(F.count(F.lit(1)).alias("sellers"), *shares)
        .orderBy("month")
    )


def repeat_rate_by_first_lateness(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Whether people order again, by the lateness band of their first order.

    As ``repeat_rate_by_first_delivery``, but grouped by the first order's
    lateness band against its estimate (``bucket`` and ``bucket_order`` as in the
    lateness report; NULL when the first order has no known lateness).
    """
    people = dim_customers.select("customer_id", "customer_unique_id")
    pairs = (
        fct_orders.where(F.col("order_purchase_ts").isNotNull())
        .select("order_id", "customer_id", "order_purchase_ts", "days_late_vs_estimate")
        .join(people, "customer_id", "inner")
    )
    per_person = pairs.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_ts", "order_id", "days_late_vs_estimate")).alias("first"),
        F.count_distinct("order_id").alias("orders"),
    )
    return (
        per_person.select(
            *late_band_columns("first.days_late_vs_estimate"), "orders"
        )
        .groupBy("bucket", "bucket_order")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count_if(F.col("orders") >= 2).alias("repeat_persons"),
        )
        .withColumn("repeat_rate", F.col("repeat_persons") / F.col("persons"))
    )


def seller_cohort_retention(fct_order_items: DataFrame) -> DataFrame:
    """Sellers grouped by their first month with a sale, and how many sell again in
    each later month.

    A seller sells in a month when it has a line of a non-canceled order (a NULL
    status is kept) purchased that month.  As for buyer cohorts, lines are first
    reduced to distinct (seller, month) pairs, so the per-seller window sees at
    most one row per calendar month however many lines a seller has.
    """
    pairs = (
        fct_order_items.where(
            F.col("order_purchase_ts").isNotNull()
            & F.col("seller_id").isNotNull()
            & ~F.col("order_status").eqNullSafe(F.lit("canceled"))
        )
        .select("seller_id", month_start("order_purchase_ts").alias("month"))
        .distinct()
    )
    with_cohort = pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("seller_id")))
    cells = with_cohort.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("sellers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("sellers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month", "months_since", "sellers", size.alias("cohort_size"),
        (F.col("sellers") / size).alias("retention"),
    )
