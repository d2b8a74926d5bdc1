"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(labelled: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run: those whose ids hash lowest.

    The hash is independent of how rows are stored or ordered, so this is a uniform
    sample.  Only ids are compared; keep other columns of ``labelled`` short.
    """
    return labelled.orderBy(F.xxhash64(id_col), id_col).limit(rows)


def sample_each(labelled: DataFrame, label_col: str, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label, the same ones on every run; all where it has no more.

    Rows are chosen by a hash of their ids, so none are sorted or moved.
    """
    sizes = labelled.groupBy(F.col(label_col).alias("__label")).agg(F.count(F.lit(1)).alias("__size"))
    place = F.pmod(F.xxhash64(id_col), F.lit(2**31))
    return labelled.join(F.broadcast(sizes), F.col(label_col) == F.col("__label")).where(
        (F.col("__size") <= rows) | (place / 2**31 < F.lit(rows) / F.col("__size"))
    ).select(*labelled.columns)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(text, label)`` of at most ``rows`` documents that ``labels`` has a label for."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = sample_rows(
        known.select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label")), "__id", rows
    )
    # At most `rows` ids and labels are broadcast.
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select(
        F.col(text_col).alias("text"), F.col("__label").alias("label")
    )
