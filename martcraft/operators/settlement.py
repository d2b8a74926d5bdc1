"""Settling accounts with sellers: what was paid for an order, split among those who served it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.functions import month_start
from martcraft.operators.sequences import in_sequence
from martcraft.session import checkpoint_root

# Whole cents of one order; the product of two such numbers still fits a decimal.
_CENTS = "decimal(18,0)"


def order_splits(orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """``(order_id, seller_id, month, items_total, paid)``: each delivered order's payments by seller, to the cent.

    Sellers share in proportion to the price and freight of their lines, or evenly if those
    add up to nothing.  Shares are rounded down to whole cents.  The cents left over go one
    each to the sellers that lost most by it, ties to the lower ``seller_id``, so that the
    shares of an order always add up to its payments.

    Repeated lines and payments count once, missing amounts as 0.  Lines without a seller
    belong to one seller NULL, who comes last in ties.  Orders without lines are left out.
    """
    checkpoint_root(orders.sparkSession)
    delivered = orders.where("order_status = 'delivered'").select("order_id", month_start("order_purchase_ts").alias("month"))
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    served = order_items.distinct().groupBy("order_id", "seller_id").agg(F.sum(value).cast("decimal(32,2)").alias("items_total"))
    paid = payments.distinct().groupBy("order_id").agg((F.sum("payment_value") * 100).cast(_CENTS).alias("cents"))
    sellers = (
        delivered.join(served, "order_id").join(paid, "order_id", "left")
        .withColumn("cents", F.coalesce("cents", F.lit(0).cast(_CENTS))).checkpoint()
    )

    whole = sellers.groupBy("order_id").agg(
        (F.sum("items_total") * 100).cast(_CENTS).alias("whole"), F.count(F.lit(1)).cast(_CENTS).alias("sellers")
    )
    part, even = (F.col("items_total") * 100).cast(_CENTS), F.col("whole") == 0
    shares = sellers.join(whole, "order_id").select(
        "order_id", "seller_id", "month", "items_total",
        (F.col("cents") * F.when(even, F.lit(1).cast(_CENTS)).otherwise(part * F.signum("whole").cast("int"))).alias("due"),
        F.when(even, F.col("sellers")).otherwise(F.abs("whole")).alias("parts"),
    ).withColumn("lost", F.pmod("due", "parts")).withColumn("floor", F.expr("(due - lost) DIV parts")).checkpoint()

    # What the sellers of an order lost by rounding adds up to the whole cents left over.
    left = shares.where("lost > 0").groupBy("order_id").agg(F.expr("sum(lost) DIV max(parts)").alias("left_over"))
    losers = shares.where("lost > 0").select(
        "order_id", "seller_id", (-F.col("lost")).alias("gain"), F.col("seller_id").isNull().alias("unnamed")
    )
    ranked = in_sequence(losers, ["order_id"], ["gain", "unnamed", "seller_id"])
    extra = ranked.join(left, "order_id").where("running <= left_over").select(
        F.col("order_id").alias("_order"), F.col("seller_id").alias("_seller"), F.lit(1).alias("extra")
    )
    same = (F.col("order_id") == F.col("_order")) & F.col("seller_id").eqNullSafe(F.col("_seller"))
    cents = F.col("floor") + F.coalesce("extra", F.lit(0))
    return shares.join(extra, same, "left").select(
        "order_id", "seller_id", "month", "items_total", (cents.cast("decimal(20,0)") / 100).cast("decimal(32,2)").alias("paid")
    )


def seller_settlement(splits: DataFrame) -> DataFrame:
    """Orders, line value and payments due per seller and purchase month, from ``order_splits``."""
    return splits.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_total").cast("decimal(32,2)").alias("items_total"),
        F.sum("paid").cast("decimal(32,2)").alias("paid_total"),
    )
