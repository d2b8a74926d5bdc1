"""Stream jobs run to completion over a landing folder of raw tables.

Each job starts its stream with an "available now" trigger, waits until every
file present has been processed and returns the current result.  Checkpoints,
sinks and history go to ``work_folder``: called again with the same one, a job resumes
where it stopped.  By default it is a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martcraft.session import scratch_path
from martcraft.sources.raw import table_path
from martcraft.streaming import incremental_orders as I
from martcraft.streaming import monthly_revenue as MR
from martcraft.streaming import review_sentiment as RS

# Files taken per micro-batch: a landing folder with millions of files is drained
# in bounded steps instead of one enormous first trigger.
FILES_PER_TRIGGER = 1000


def orders_stream_monthly_revenue(spark: SparkSession, root: str, work_folder: str | None = None) -> DataFrame:
    """Monthly non-canceled orders and revenue, kept by a stream over orders and payments."""
    work = work_folder or scratch_path(spark, "orders-stream-monthly-revenue")
    q = MR.start_monthly_revenue_stream(
        spark,
        table_path(root, "purchases"),
        table_path(root, "order_payments"),
        checkpoint_location=f"{work}/checkpoint",
        contributions_path=f"{work}/contributions",
        max_files_per_trigger=FILES_PER_TRIGGER,
    )
    q.awaitTermination()
    return MR.read_monthly_revenue(spark, f"{work}/contributions")


def reviews_stream_daily_sentiment(spark: SparkSession, root: str, work_folder: str | None = None) -> DataFrame:
    """Daily review counts per sentiment, kept by a stream over the review table."""
    work = work_folder or scratch_path(spark, "reviews-stream-daily-sentiment")
    q = RS.start_daily_sentiment_stream(
        spark,
        table_path(root, "order_reviews"),
        checkpoint_location=f"{work}/checkpoint",
        output_path=f"{work}/result",
        max_files_per_trigger=FILES_PER_TRIGGER,
    )
    q.awaitTermination()
    return RS.read_daily_sentiment(spark, f"{work}/result")


def incremental_fct_orders_upsert(spark: SparkSession, root: str, work_folder: str | None = None) -> DataFrame:
    """The order fact upserted by a stream over orders, lines, payments and reviews."""
    work = work_folder or scratch_path(spark, "incremental-fct-orders")
    q = I.start_incremental_fct_orders(
        spark,
        {
            "orders": table_path(root, "purchases"),
            "order_items": table_path(root, "order_lines"),
            "payments": table_path(root, "order_payments"),
            "reviews": table_path(root, "order_reviews"),
        },
        checkpoint_location=f"{work}/checkpoint",
        history_path=f"{work}/history",
        max_files_per_trigger=FILES_PER_TRIGGER,
    )
    q.awaitTermination()
    return I.store_fct_orders(spark, f"{work}/history", f"{work}/fct_orders")
