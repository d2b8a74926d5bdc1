"""Removal of lines that many documents repeat, kept up to date as documents come and go.

Two tables are the state, both ordinary DataFrames to be stored between runs:

* reference counts: for every line key, in how many documents it stands.  Adding
  documents adds to the counts, deleting them subtracts, so a deletion restores
  exactly what the counts were before;
* filters: for each shard of the key space, a cuckoo filter of the keys that have
  reached the limit.  Keys that cross the limit upwards are added to their shard's
  filter, keys that fall below it are discarded from it.

To clean documents, their lines are sent to the shards, in several parts each so that a
line in very many documents doesn't load one task, and the filter of a shard passes on
only lines that may be repeated.  The exact counts decide on those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martcraft.llm.cuckoo import CuckooFilter
from martcraft.llm.text import WHITE_SPACE, ascii_lower, filled, lines_of

SHARDS = 256
MIN_DOCUMENTS = 10
# Parts into which the lines of a shard are dealt.
PARTS = 8
# The seed of Spark's own XXH64.
SPARK_SEED = 42


def _keys(lines: Column) -> Column:
    """Each line without white space at its ends and with A-Z lower-cased."""
    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE))), ascii_lower)


def _hashed(key: Column) -> list[Column]:
    """Two independent hashes of a key."""
    return [F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("check")]


def _shard(shards: int) -> Column:
    return F.pmod(F.shiftright("key", 20), F.lit(shards)).cast("int").alias("shard")


def _lines(docs: DataFrame, text_col: str, *others: Column) -> DataFrame:
    """The distinct lines of each document, hashed, and the hashes of their keys; blank ones left out."""
    # Distinct plain texts are found by hashing; distinct structs would be compared one by one.
    lines = F.array_distinct(lines_of(F.col(text_col)))
    both = docs.select(*others, lines.alias("__lines")).select(
        "*", F.explode(F.arrays_zip(F.transform("__lines", lambda line: F.xxhash64(line)).alias("line"), _keys(F.col("__lines")).alias("text")))
        .alias("__line")
    ).where("__line.text <> ''")
    return both.drop("__lines").select("*", F.col("__line.line").alias("line"), *_hashed(F.col("__line.text"))).drop("__line")


def count_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Reference counts ``(key, check, n_docs)``: in how many rows of ``docs`` each line key stands.

    The key is the line without white space at its ends and with A-Z lower-cased.
    """
    keys = docs.select(F.explode(F.array_distinct(_keys(lines_of(F.col(text_col))))).alias("text"))
    return keys.where("text <> ''").select(*_hashed(F.col("text"))).groupBy("key", "check").agg(F.count(F.lit(1)).alias("n_docs"))


def change_counts(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Reference counts after documents were added and others, counted before, removed.

    ``added`` and ``removed`` are reference counts of those documents.
    """
    parts = counts.select("key", "check", "n_docs")
    if added is not None:
        parts = parts.union(added.select("key", "check", "n_docs"))
    if removed is not None:
        parts = parts.union(removed.select("key", "check", -F.col("n_docs")))
    return parts.groupBy("key", "check").agg(F.sum("n_docs").alias("n_docs")).where("n_docs <> 0")


def build_filters(counts: DataFrame, min_docs: int = MIN_DOCUMENTS, shards: int = SHARDS) -> DataFrame:
    """``(shard, filter)``: the keys in ``min_docs`` or more documents, as a cuckoo filter per shard.

    A shard's keys are held in one task, so choose ``shards`` to leave each some
    hundred thousand repeated lines at most.
    """

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(frame["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": [frame["shard"].iloc[0]], "filter": [made.to_bytes()]})

    often = counts.where(F.col("n_docs") >= min_docs).select(_shard(shards), "key").distinct()
    return often.groupBy("shard").applyInPandas(build, "shard int, filter binary")


def change_filters(
    filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int = MIN_DOCUMENTS, shards: int = SHARDS
) -> DataFrame:
    """The filters after the counts changed from ``before`` to ``after``.

    Only keys that crossed the limit are added or discarded.  A shard that has no
    room for its new keys is built anew from ``after``.
    """
    old = before.groupBy("key").agg(F.max("n_docs").alias("n_before"))
    new = after.groupBy("key").agg(F.max("n_docs").alias("n_after"))
    was, now = (F.coalesce(F.col(c), F.lit(0)) >= min_docs for c in ("n_before", "n_after"))
    both = old.join(new, "key", "full").select(_shard(shards), "key", was.alias("was"), now.alias("now"))
    crossed = both.where("was <> now")

    def update(key: tuple, held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        if changes.empty:
            return held[["shard", "filter"]]
        gone = changes.loc[~changes["now"], "key"].to_numpy().view(np.uint64)
        come = changes.loc[changes["now"], "key"].to_numpy().view(np.uint64)
        if held.empty:
            data = CuckooFilter.of(come).to_bytes()
        else:
            known = CuckooFilter.from_bytes(held["filter"].iloc[0])
            for k in gone:
                known.discard(int(k))
            data = known.to_bytes() if all(known.add(int(k)) for k in come) else None
        return pd.DataFrame({"shard": [key[0]], "filter": [data]})

    updated = filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(
        update, "shard int, filter binary"
    )
    rebuilt = build_filters(after, min_docs, shards).withColumnRenamed("filter", "rebuilt")
    return updated.join(rebuilt, "shard", "left").select("shard", F.coalesce("filter", "rebuilt").alias("filter"))


def _may_repeat(lines: DataFrame, filters: DataFrame, id_type: str) -> DataFrame:
    """The lines whose key the filter of their shard may hold."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    known = filters.select(
        "shard", parts, "filter", F.lit(None).cast(id_type).alias("id"),
        *[F.lit(None).cast("long").alias(c) for c in ("line", "key", "check")],
    )
    dealt = lines.select(
        "shard", F.pmod(F.xxhash64("id", "line"), F.lit(PARTS)).cast("int").alias("part"),
        F.lit(None).cast("binary").alias("filter"), "id", "line", "key", "check",
    )
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # In each part of a shard the filter comes first, then the lines.
    sorted_parts = known.union(dealt).withColumn("is_line", F.col("filter").isNull()).repartition(
        partitions, "shard", "part"
    ).sortWithinPartitions("shard", "part", "is_line")

    def probe(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        shard, current = None, None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            filters_at = np.flatnonzero(~batch.column("is_line").to_numpy(zero_copy_only=False))
            keys = pc.fill_null(batch.column("key"), 0).to_numpy().view(np.uint64)
            hit = np.zeros(len(keys), bool)
            edges = [0, *filters_at.tolist(), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if start in filters_at:
                    shard, current = shards[start], CuckooFilter.from_bytes(batch.column("filter")[start].as_py())
                    start += 1
                own = slice(start, end)
                if current is not None and start < end:
                    hit[own] = current.might_hold(keys[own]) & (shards[own] == shard)
            yield batch.filter(pa.array(hit)).select(["id", "line", "key", "check"])

    return sorted_parts.mapInArrow(probe, f"id {id_type}, line long, key long, check long")


def _without_lines(texts: pd.Series, hashes: pd.Series) -> pd.DataFrame:
    """Texts without the lines that have these hashes, and how many those are; NULL for NULL."""
    rows = []
    for text, own in zip(texts, hashes):
        if text is None:
            rows.append((None, None))
            continue
        unwanted, lines = set(np.asarray(own, np.int64).view(np.uint64).tolist()), text.split("\n")
        kept = [line for line in lines if xxh64_intdigest(line.encode(), SPARK_SEED) not in unwanted]
        rows.append((len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_dropped", "kept_text"])


def drop_repeated_lines(
    docs: DataFrame,
    counts: DataFrame,
    filters: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = MIN_DOCUMENTS,
    shards: int = SHARDS,
) -> DataFrame:
    """``(id, n_lines, n_dropped, kept_text)`` per row of ``docs``.

    Lines whose key stands in ``min_docs`` or more documents by ``counts`` are
    dropped wherever they occur; the others stay, joined by line feeds.  Blank lines
    always stay.  A NULL text is an empty one: one empty line.  Rows with the same
    id, or with none, each get their own result.  Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    lines = _lines(docs, text_col, F.col(id_col).alias("id")).select(_shard(shards), "id", "line", "key", "check")
    often = counts.where(F.col("n_docs") >= min_docs).select(F.col("key").alias("k"), F.col("check").alias("c"))
    repeated = (
        _may_repeat(lines, filters, id_type)
        .join(often, (F.col("key") == F.col("k")) & (F.col("check") == F.col("c")), "left_semi")
        .groupBy("id").agg(F.collect_set("line").alias("repeated"))
        .select(F.col("id").alias("__id"), "repeated")
    )
    # Only texts with repeated lines go to Python, where looking up a line takes no longer the more there are.
    affected = F.when(F.col("repeated").isNotNull(), F.col("text"))
    without_lines = F.pandas_udf(_without_lines, "n_dropped long, kept_text string")
    return (
        docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
        .join(repeated, F.col("id").eqNullSafe(F.col("__id")), "left")
        .select("id", "text", without_lines(affected, "repeated").alias("rest"))
        .select(
            "id",
            (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
            F.coalesce("rest.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
            F.coalesce("rest.kept_text", "text").alias("kept_text"),
        )
    )
