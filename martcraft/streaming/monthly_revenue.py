"""Monthly non-canceled orders and payment revenue, kept current from two streams.

Orders and payments arrive as separate streams, in any order: a payment may land
before its order, and late orders land long after newer ones.  Each order that
counts (purchase time known, status not canceled) contributes one order to its
purchase month, and every payment of such an order contributes its value to the
same month.  That is a stream-stream inner join on ``order_id`` -- Spark keeps
both sides in its state store, so whichever side comes second still finds its
partner -- unioned with the counted orders themselves.  The contributions are appended to a
folder, while offsets and join state live in the checkpoint folder, so a restart neither
loses nor double-counts rows.

The monthly table is their sum per month, equal to the batch ``monthly_revenue`` over all
rows seen so far.  Money is carried as integer
cents so every sum is exact.  Everything runs in the JVM; there is no Python in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martcraft.functions import month_start
from martcraft.schemas import ORDERS, PAYMENTS
from martcraft.streaming.sources import append_stream, read_appended, read_stream

CONTRIBUTION_SCHEMA = (
    T.StructType().add("month", T.DateType()).add("orders", T.LongType()).add("revenue_cents", T.LongType())
)


def counted_orders(orders: DataFrame) -> DataFrame:
    """Orders that count toward monthly revenue, with their purchase month."""
    return orders.where(
        F.col("order_purchase_ts").isNotNull()
        & ~F.col("order_status").eqNullSafe(F.lit("canceled"))
    ).select("order_id", month_start("order_purchase_ts").alias("month"))


def monthly_contributions(orders: DataFrame, payments: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """One +1 row per counted order and one cents row per payment of a counted order.

    With ``salt_buckets`` above 1 the join key is salted: each counted order is
    kept in every salt slot and each payment goes to one slot chosen by a hash of
    its own columns (deterministic, so a replayed batch matches the same way).
    An order with a huge number of payments is then spread over that many state
    partitions, at the price of keeping each order that many times.
    """
    counted = counted_orders(orders)
    pays = payments.select(
        F.col("order_id").alias("paid_order_id"),
        (F.col("payment_value") * 100).cast("long").alias("cents"),
        F.pmod(F.xxhash64(*[F.col(c) for c in payments.columns]), F.lit(salt_buckets)).cast("int").alias(
            "pay_salt"
        ),
    )
    salted = counted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = (F.col("order_id") == F.col("paid_order_id")) & (F.col("salt") == F.col("pay_salt"))
    paid = salted.join(pays, cond, "inner").select(
        "month", F.lit(0).cast("long").alias("orders"), F.col("cents").alias("revenue_cents")
    )
    placed = counted.select(
        "month", F.lit(1).cast("long").alias("orders"), F.lit(0).cast("long").alias("revenue_cents")
    )
    return placed.unionByName(paid)


def start_monthly_revenue_stream(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    checkpoint_location: str,
    contributions_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    salt_buckets: int = 1,
) -> StreamingQuery:
    """Start the stream that appends monthly contributions under ``contributions_path``."""
    orders = read_stream(spark, orders_path, ORDERS, max_files_per_trigger)
    payments = read_stream(spark, payments_path, PAYMENTS, max_files_per_trigger)
    contributions = monthly_contributions(orders, payments, salt_buckets)
    return append_stream(contributions, contributions_path, checkpoint_location, available_now)


def monthly_revenue_from_contributions(contributions: DataFrame) -> DataFrame:
    """Orders and revenue per month with at least one counted order, ascending."""
    return (
        contributions.groupBy("month")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue_cents").alias("cents"))
        .where(F.col("orders") > 0)
        .select(
            "month",
            F.col("orders").cast("bigint").alias("orders"),
            (F.col("cents").cast("decimal(32,0)") / 100).cast("decimal(32,2)").alias("revenue"),
        )
        .orderBy("month")
    )


def read_monthly_revenue(spark: SparkSession, contributions_path: str) -> DataFrame:
    """The current monthly table from the contributions so far."""
    return monthly_revenue_from_contributions(read_appended(spark, contributions_path, CONTRIBUTION_SCHEMA))
