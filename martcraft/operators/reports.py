"""Dashboard reports over the marts.

The executive overview reads ``fct_orders``, ``fct_order_items``, ``dim_products``
and ``dim_customers``; the delivery operations page reads ``delivered_orders``
(delivered orders with a delivery time and on-time flag) and ``fct_order_items``.

NULL rules follow the dashboard, not SQL: a sum over nothing is 0, NULL group
keys are dropped before grouping, and a "not canceled" filter keeps NULL
statuses.  Top-k ties always break on the group keys, ascending.  Every report
is a distributed aggregate; only its small result reaches the caller.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft.functions import (
    LATE_BAND_EDGES,
    LATE_BAND_LABELS,
    late_band_label,
    late_band_order,
    month_start,
    pct_of,
    rate,
    round_half_even,
)
from martcraft.operators.marts import FCT_ORDERS_COLUMNS
from martcraft.operators.quantiles import exact_median

_REVENUE = T.DecimalType(32, 2)


def _sum_or_zero(column: str, dtype: T.DataType = _REVENUE) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(dtype)


def _kpi_aggregates(total_customers: F.Column) -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("total_orders"),
        total_customers.alias("total_customers"),
        _sum_or_zero("payment_total").alias("total_revenue"),
        F.avg(F.col("payment_total").cast("double")).alias("avg_order_value"),
        rate("delivered_on_time").alias("on_time_rate"),
        F.avg("days_to_delivery").alias("avg_days_to_delivery"),
        F.avg("avg_review_score").alias("avg_review_score"),
    ]


def executive_kpis(fct_orders: DataFrame) -> DataFrame:
    """Headline figures over delivered orders (also those without a delivery time).

    ``total_customers`` counts distinct per-order buyer records, not people.
    ``avg_review_score`` is a mean of per-order means.  One row, also for no input.
    """
    delivered = fct_orders.where(F.col("order_status") == "delivered")
    return delivered.agg(*_kpi_aggregates(F.count_distinct("customer_id")))


def executive_kpis_approx_customers(fct_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``executive_kpis`` with a HyperLogLog++ distinct buyer count.

    The sketch has a fixed size per aggregate, so the count needs no shuffle of
    distinct values; relative standard error ``rsd`` (default 1%).
    """
    delivered = fct_orders.where(F.col("order_status") == "delivered")
    approx = F.coalesce(F.approx_count_distinct("customer_id", rsd), F.lit(0)).cast("bigint")
    return delivered.agg(*_kpi_aggregates(approx))


def monthly_revenue(fct_orders: DataFrame) -> DataFrame:
    """Orders and payment revenue per purchase month, canceled orders excluded.

    A NULL status is kept (it is not 'canceled'); orders without a purchase time
    are dropped.  Empty months are absent.  Ascending by month.
    """
    kept = fct_orders.where(
        F.col("order_purchase_ts").isNotNull()
        & ~F.col("order_status").eqNullSafe(F.lit("canceled"))
    )
    return (
        kept.groupBy(month_start("order_purchase_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), _sum_or_zero("payment_total").alias("revenue"))
        .orderBy("month")
    )


def top_categories(fct_order_items: DataFrame, dim_products: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` categories with the most line revenue, over all order statuses.

    Lines with a NULL or unknown product drop; ``'Unknown'`` is an ordinary
    category.  ``orders`` counts distinct orders, revenue sums ``item_total``.
    """
    p = dim_products.select("product_id", "product_category", "category_group")
    j = fct_order_items.select("product_id", "order_id", "item_total").join(p, "product_id", "inner")
    return (
        j.groupBy("product_category", "category_group")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            _sum_or_zero("item_total", T.DecimalType(23, 2)).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), "product_category", "category_group")
        .limit(limit)
    )


def _with_state(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    states = dim_customers.select("customer_id", "customer_state")
    return fct_orders.join(states, "customer_id", "left")


def state_orders(fct_orders: DataFrame, dim_customers: DataFrame, limit: int | None = None) -> DataFrame:
    """Orders and payment revenue per customer state (as stored), all statuses.

    Orders with no or a NULL state drop.  Busiest state first, ties by state.
    """
    j = _with_state(fct_orders.select("order_id", "customer_id", "payment_total"), dim_customers)
    out = (
        j.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("orders"), _sum_or_zero("payment_total").alias("revenue"))
        .orderBy(F.col("orders").desc(), "customer_state")
    )
    return out.limit(limit) if limit is not None else out


def top_state_share(state_orders_df: DataFrame) -> DataFrame:
    """The state with most orders and its percentage of all orders with a known state.

    One global aggregate: ``min_by`` on (-orders, state) picks the leader (a tie
    goes to the lowest state) while the same pass sums all orders.  No row when
    there are no states.
    """
    agg = state_orders_df.agg(
        F.min_by(
            F.struct("customer_state", "orders"),
            F.struct((-F.col("orders")).alias("neg_orders"), F.col("customer_state")),
        ).alias("leader"),
        F.sum("orders").alias("all_orders"),
    )
    return agg.where(F.col("leader").isNotNull()).select(
        F.col("leader.customer_state").alias("customer_state"),
        F.col("leader.orders").alias("orders"),
        pct_of("leader.orders", "all_orders").alias("share_pct"),
    )


def deliveries(fct_orders: DataFrame) -> DataFrame:
    """Delivered orders with a known delivery time and on-time flag."""
    return fct_orders.where(
        (F.col("order_status") == "delivered")
        & F.col("days_to_delivery").isNotNull()
        & F.col("delivered_on_time").isNotNull()
    )


def delivered_orders(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """``deliveries`` with the buyer's state, NULL when the buyer record is missing."""
    return _with_state(deliveries(fct_orders), dim_customers).select(*FCT_ORDERS_COLUMNS, "customer_state")


def _delivery_kpi_aggregates(median: F.Column) -> list[F.Column]:
    late = F.col("days_late_vs_estimate") > 0
    return [
        F.count(F.lit(1)).alias("delivered_orders"),
        rate("delivered_on_time").alias("on_time_rate"),
        F.avg("days_to_delivery").alias("avg_days"),
        median.alias("median_days"),
        F.count_if(late).alias("late_orders"),
        pct_of(F.count_if(late), F.count(F.lit(1))).alias("late_pct"),
        F.avg(F.when(late, F.col("days_late_vs_estimate"))).alias("avg_days_late"),
        F.avg("hours_to_approval").alias("avg_hours_to_approval"),
    ]


def delivery_kpis(delivered: DataFrame) -> DataFrame:
    """Delivery headline figures with the exact median of delivery days.

    A NULL lateness (no estimate) is neither on time nor late.  The four columns
    the figures need are persisted once, so the upstream plan runs a single time
    for the aggregate pass and the few passes of the distributed exact median (see
    ``quantiles``); the result is the one-row table of figures.  With no rows:
    counts 0, the rest NULL.
    """
    spark = delivered.sparkSession
    cols = delivered.select(
        "delivered_on_time", "days_to_delivery", "days_late_vs_estimate", "hours_to_approval"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        figures = cols.agg(*_delivery_kpi_aggregates(F.lit(None).cast("double")))
        row = figures.first()
        median = exact_median(cols, "days_to_delivery")
    finally:
        cols.unpersist()
    values = row.asDict()
    values["median_days"] = median
    return spark.createDataFrame([tuple(values[c] for c in figures.columns)], figures.schema)


def delivery_kpis_approx_median(delivered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``delivery_kpis`` with a sketch median: an actual value whose rank is within
    ``1/accuracy`` of the middle, found in the same single aggregation pass."""
    median = F.percentile_approx(F.col("days_to_delivery"), 0.5, accuracy)
    return delivered.agg(*_delivery_kpi_aggregates(median))


def delivery_histogram(delivered: DataFrame, max_days: float = 60, bins: int = 60) -> DataFrame:
    """Orders per equal-width bin of delivery days, up to ``max_days``.

    Bin k holds [k*w, (k+1)*w) with w = max_days / bins; exactly ``max_days``
    joins the last bin; negative days fall in negative bins.  Empty bins are
    omitted.  Ascending by bin.
    """
    width = float(max_days) / bins
    d = F.col("days_to_delivery")
    k = F.least(F.floor(d / F.lit(width)), F.lit(bins - 1).cast("bigint"))
    return (
        delivered.where(d <= F.lit(float(max_days)))
        .groupBy(k.alias("k"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            (F.col("k") * F.lit(width)).cast("double").alias("bin_start"),
            ((F.col("k") + 1) * F.lit(width)).cast("double").alias("bin_end"),
            "orders",
        )
        .orderBy("bin_start")
    )


def delivery_tail(delivered: DataFrame, max_days: float = 60) -> DataFrame:
    """Orders whose delivery took more than ``max_days``, as a count and a share."""
    over = F.count_if(F.col("days_to_delivery") > F.lit(float(max_days)))
    return delivered.agg(
        over.alias("orders"),
        pct_of(over, F.count(F.lit(1))).alias("share_pct"),
    )


def state_delivery_performance(delivered: DataFrame, limit: int = 15) -> DataFrame:
    """On-time rate and mean delivery days for the ``limit`` busiest known states.

    ``on_time_pct`` is the rate in percent, rounded to one decimal half-to-even.
    """
    return (
        delivered.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rate("delivered_on_time").alias("on_time_rate"),
            F.avg("days_to_delivery").alias("avg_days"),
        )
        .orderBy(F.col("orders").desc(), "customer_state")
        .limit(limit)
        .withColumn("on_time_pct", round_half_even(F.col("on_time_rate") * 100, 1))
    )


def late_buckets(delivered: DataFrame, edges=LATE_BAND_EDGES, labels=LATE_BAND_LABELS) -> DataFrame:
    """Delivered orders per lateness band (right-closed, fractional days), with shares.

    Always one row per band, in band order, empty bands showing 0.  All band
    counts and the total come from one global aggregate that is then unpivoted,
    so no label table or window is needed.  NULL lateness is in no band and not
    in the total.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than band edges")
    order = late_band_order("days_late_vs_estimate", edges)
    n_bands = len(edges) + 1
    counts = delivered.agg(
        *[F.count_if(order == i).alias(f"b{i}") for i in range(1, n_bands + 1)],
        F.count(order).alias("total"),
    )
    stacked = ", ".join(
        f"'{label.replace(chr(39), chr(39) * 2)}', {i}, b{i}" for i, label in enumerate(labels, start=1)
    )
    return counts.select(
        F.expr(f"stack({n_bands}, {stacked}) as (bucket, bucket_order, orders)"),
        F.col("total"),
    ).select(
        "bucket",
        F.col("bucket_order").cast("int").alias("bucket_order"),
        F.col("orders").cast("bigint").alias("orders"),
        pct_of("orders", "total").alias("share"),
    )


def worst_sellers(
    fct_order_items: DataFrame,
    delivered: DataFrame,
    min_orders: int = 50,
    limit: int = 15,
    keep_rate: bool = False,
) -> DataFrame:
    """Sellers with the lowest item-weighted on-time rate among those with at least
    ``min_orders`` delivered orders.

    Each line of a delivered order counts (repeated lines twice), while ``orders``
    is distinct.  Ranking uses the unrounded rate, ties to the lower seller; the
    shown percentage and days are rounded to one decimal, half to even.  With
    ``keep_rate`` the unrounded ``on_time_rate`` is kept as a last column.
    """
    d = delivered.select("order_id", "delivered_on_time", "days_to_delivery")
    j = fct_order_items.select("order_id", "seller_id").join(d, "order_id", "inner")
    return (
        j.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            rate("delivered_on_time").alias("on_time_rate"),
            F.avg("days_to_delivery").alias("avg_days"),
        )
        .where(F.col("orders") >= min_orders)
        .orderBy("on_time_rate", "seller_id")
        .limit(limit)
        .select(
            "seller_id",
            "orders",
            round_half_even(F.col("on_time_rate") * 100, 1).alias("on_time_pct"),
            round_half_even("avg_days", 1).alias("avg_days"),
            *(["on_time_rate"] if keep_rate else []),
        )
    )


def late_band_columns(days_late: str = "days_late_vs_estimate") -> list[F.Column]:
    """``bucket`` and ``bucket_order`` columns for a lateness column."""
    return [
        late_band_label(days_late).alias("bucket"),
        late_band_order(days_late).alias("bucket_order"),
    ]
