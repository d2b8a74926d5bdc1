"""Ranked search in review texts, from a stored word index."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _plain_letters() -> tuple[str, str]:
    """Letters with accents or cedillas, and what they are without."""
    marked = {}
    for code in range(0xC0, 0x2000):
        letter = chr(code)
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(unicodedata.combining(mark) for mark in marks):
            marked[letter] = base
    return "".join(marked), "".join(marked.values())


def words_of(text: Column) -> Column:
    """The text's runs of letters and decimal digits, without regard to case, accents and cedillas."""
    # Marks may also stand by themselves after their letter.
    bare = F.translate(F.regexp_replace(F.lower(text), r"\p{M}+", ""), *_plain_letters())
    return F.regexp_extract_all(bare, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def store_review_index(reviews: DataFrame, path: str) -> None:
    """Store the word index of ``reviews`` in a new folder ``path``.

    It holds a row for each word of each review, with how often the review has it and how
    many words the review has, and one row without a word for each review.  Rows are sorted
    by word, so a search reads only the parts of the files that hold its words.  Repeated
    rows of ``reviews`` count once; reviews without words are left out.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    split = reviews.distinct().select("review_id", "order_id", words_of(text).alias("found")).where(F.size("found") > 0)
    sized = split.select("review_id", "order_id", F.size("found").alias("words"), "found")
    # The row without a word counts the review itself.
    entries = sized.select("review_id", "order_id", "words", F.explode(F.concat(F.array(F.lit("")), "found")).alias("word"))
    index = entries.groupBy("word", "review_id", "order_id", "words").agg(F.count(F.lit(1)).alias("times"))
    index.repartitionByRange("word", "review_id").sortWithinPartitions("word", "review_id").write.parquet(path)


def search_reviews(spark: SparkSession, path: str, searches: Sequence[str]) -> DataFrame:
    """``(search, review_id, order_id, score)``: the reviews with a word of each search, best first.

    Only the index in ``path`` is read.  A word weighs more the fewer reviews have it, and
    the more often a review has it for its length (BM25 with k1 = 1.2 and b = 0.75).  The
    order of a search's words and repeats among them don't matter.
    """
    index = spark.read.parquet(path)
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word")
    ).collect()
    reviews, mean_words = index.where("word = ''").agg(F.count(F.lit(1)), F.avg("words")).first()
    hits = index.where(F.col("word").isin(sorted({row.word for row in asked})))
    having = hits.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    wanted = spark.createDataFrame(asked, "search string, word string").join(having, "word")
    rarity = F.log(1 + (reviews - F.col("having") + 0.5) / (F.col("having") + 0.5))
    density = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("words") / F.lit(mean_words))
    # One row for each word of a search is broadcast.
    return (
        hits.join(F.broadcast(wanted), "word")
        .groupBy("search", "review_id", "order_id").agg(F.sum(rarity * density).alias("score"))
        .orderBy("search", F.desc("score"), "review_id", "order_id")
    )
