"""One job for each corpus operator over a landing folder's whole tables.

Every job takes ``(spark, landing_folder)`` and returns one row per document, page or
piece.  The operators themselves are in the neighbouring modules; the jobs choose tables,
parameters and the columns to report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm import (
    byte_bpe, exact_dedup, fill_in_middle, language_id, line_dedup, packing, quality, simhash, source_mix, toxicity,
    url_filter,
)
from martcraft.llm.sampling import labelled_texts
from martcraft.llm.text import held_out
from martcraft.session import checkpoint_root

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)

# Weights of the sources by name, starting over after the last.
SOURCE_WEIGHTS = (5, 2, 1)


def read_texts(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of texts.  Batches sent to Python are kept small, since texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 * 2**20))
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates, named by the smallest doc_id."""
    found = simhash.near_duplicates(read_texts(spark, folder))
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many of them stand in ten or more documents, and a hash of the rest."""
    checkpoint_root(spark)
    docs = read_texts(spark, folder)
    counts = line_dedup.count_lines(docs).where(F.col("n_docs") >= line_dedup.MIN_DOCUMENTS).checkpoint()
    kept = line_dedup.drop_repeated_lines(docs, counts, line_dedup.build_filters(counts))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, by host and path rules and else by its host's links."""
    judged = url_filter.judge_urls(read_texts(spark, folder, "pages"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from four fifths of those that name theirs."""
    docs = read_texts(spark, folder)
    apart = held_out(F.col("doc_id"), 5, 0)
    model = language_id.fit_language_model(docs.where(~apart))
    return docs.select(
        "doc_id", apart.alias("held_out"), language_id.language_of(model, F.col("text"), spark).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(read_texts(spark, folder), vocabulary("byte_bpe_50k.json"))
    return packed.withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    docs = read_texts(spark, folder)
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    marked = exact_dedup.mark_exact_copies(docs.select("doc_id", "text", digest.alias("text_sha256")))
    return marked.select("doc_id", "copies.keep_id", "copies.group_size", "copies.kept", "text_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from four fifths of the labels."""
    docs = read_texts(spark, folder)
    labels = read_texts(spark, folder, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    trees = quality.fit_quality(labelled_texts(docs, labels, "quality", quality.TRAINING_DOCS))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), quality.quality_of(trees, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.LIMIT).cast("int"))


def fit_document_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A toxicity model of ``docs``, learnt from two thirds of the labels."""
    labels = read_texts(spark, folder, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    return toxicity.fit_toxicity(labelled_texts(docs, labels, "toxic", toxicity.TRAINING_DOCS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learnt from two thirds of the labels."""
    docs = read_texts(spark, folder)
    model = fit_document_toxicity(spark, docs, folder)
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), toxicity.toxicity_of(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.LIMIT).cast("int"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's BPE tokens, counted and hashed, and a hash of what they decode to."""
    decoded = byte_bpe.encode_and_decode_documents(read_texts(spark, folder), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return decoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix as large as the corpus, with its sources at target weights."""
    mixed = source_mix.mix_sources(read_texts(spark, folder), SOURCE_WEIGHTS)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fill-in-the-middle training text, hashed, and a hash of the text restored from it."""
    written = fill_in_middle.fill_in_middle(read_texts(spark, folder))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return written.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
