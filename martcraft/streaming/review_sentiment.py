"""Daily review counts by sentiment, kept current from the review stream.

The stream appends the creation time and score of each review to a folder.  The counts are
taken from there, so they are never rewritten in place and readers always find them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martcraft.operators.analytics import daily_review_sentiment
from martcraft.schemas import RAW_REVIEWS
from martcraft.streaming.sources import append_stream, read_appended, read_stream

SCORES = T.StructType([RAW_REVIEWS["review_creation_ts"], RAW_REVIEWS["review_score"]])


def start_daily_sentiment_stream(
    spark: SparkSession,
    reviews_path: str,
    checkpoint_location: str,
    output_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once current input is done."""
    stream = read_stream(spark, reviews_path, RAW_REVIEWS, max_files_per_trigger)
    return append_stream(stream.select(*SCORES.fieldNames()), output_path, checkpoint_location, available_now)


def read_daily_sentiment(spark: SparkSession, output_path: str) -> DataFrame:
    """The counts over all reviews so far."""
    return daily_review_sentiment(read_appended(spark, output_path, SCORES))
