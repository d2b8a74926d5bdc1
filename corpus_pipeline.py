"""Prepare a corpus for training: filter, de-duplicate and pack its documents.

Each stage takes ``(spark, docs, landing_folder)`` and gives the documents that stay, the
last one the packed sequences.  Between stages the documents are stored, so a lost
executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm import exact_dedup, jobs, language_id, packing, simhash, toxicity
from martcraft.llm.text import held_out
from martcraft.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less than 70 % likely to be toxic."""
    model = jobs.fit_document_toxicity(spark, docs, folder)
    return docs.where(toxicity.toxicity_of(model, F.col("text")) < toxicity.LIMIT)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Documents in a ``wanted`` language, by default any that the corpus names; those without any letter go.

    A document that doesn't name its language gets the one found.
    """
    model = language_id.fit_language_model(docs.where(~held_out(F.col("doc_id"), 5, 0)))
    if not model.languages:  # no document names its language, but texts with letters have one
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_of(model, F.col("text"), spark)["lang"]
    named = [F.coalesce("lang", "__found").alias("lang") if c == "lang" else F.col(c) for c in docs.columns]
    return docs.withColumn("__found", found).where(F.col("__found").isin(*(wanted or model.languages))).select(*named)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"))
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    docs = jobs.read_texts(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
