"""Exact de-duplication by progressive refinement.

Groups of possible copies are refined in three steps, each looking at more of the text:

1. by length in bytes, then by a hash of the first characters, both taken in one scan
   that keeps two numbers per document;
2. lengths and prefixes that several documents share go into a bitmap, sized by their
   number and bounded, which every task gets; a document whose pair is not in it has no
   copy and is done, its content never hashed and its row never shuffled;
3. only the others are read in full: their SHA-256 decides.

The bitmap can only err by letting a document through to the full hash, never by
holding one back, so its size affects speed and not the result.

What is known of each group is stored before its rows are joined to it.  Spark can then
split a group that holds a large part of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.text import ascii_lower, filled
from martcraft.session import checkpoint_root

PREFIX_CHARS = 256
# Bits for each shared length and prefix, and the most there are: 2**28 bits are 32 MB to broadcast.
BITS_EACH = 16
BITMAP_BITS = 2**28


def normalised(text: Column) -> Column:
    """What two texts are compared by: A-Z lower-cased, NULL as the empty text."""
    return ascii_lower(filled(text))


def _length_and_prefix(text: Column) -> Column:
    """A number that stands for a text's length and prefix."""
    return F.xxhash64(F.octet_length(filled(text)), normalised(F.substring(text, 1, PREFIX_CHARS)))


def _shared_slots(docs: DataFrame, text_col: str, most_bits: int) -> tuple[DataFrame, int]:
    """Bitmaps of the lengths and prefixes that two or more documents have, and their number of bits."""
    shared = (
        docs.select(_length_and_prefix(F.col(text_col)).alias("key")).groupBy("key").count()
        .where("count > 1").select("key").checkpoint()
    )
    bits = min(most_bits, 1 << (BITS_EACH * shared.count()).bit_length())
    slot = F.pmod("key", F.lit(bits))
    bitmaps = shared.groupBy(F.bitmap_bucket_number(slot).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("__bits")
    )
    return bitmaps, bits


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (position % 8).cast("int") + 1)
    return byte.cast("int").bitwiseAND(mask) != 0


def mark_exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    into: str = "copies",
    bitmap_bits: int = BITMAP_BITS,
) -> DataFrame:
    """Every row of ``docs`` with a struct ``into``: ``keep_id``, ``group_size``, ``kept``.

    Texts are copies when they are equal after lower-casing A-Z; NULL counts as the
    empty text.  ``keep_id`` is the largest id of the group, and ``kept`` marks its
    row.  Rows that repeat both the id and the text are alike in all of this: each
    counts in ``group_size`` and has the same ``kept``.  In a group without any id
    nothing is kept apart from others, so ``keep_id`` is NULL and all rows stay.
    An empty table gives an empty one.  Other columns pass through; ``into`` must
    not be the name of one of them.
    """
    if into in docs.columns:
        raise ValueError(f"column {into!r} exists; choose another name with into=")
    text, doc_id = F.col(text_col), F.col(id_col)
    checkpoint_root(docs.sparkSession)
    slots, bits = _shared_slots(docs, text_col, bitmap_bits)
    slot = F.pmod(_length_and_prefix(text), F.lit(bits))
    scanned = docs.join(F.broadcast(slots), F.bitmap_bucket_number(slot) == F.col("__bucket"), "left")
    may_repeat = F.coalesce(_is_set(F.col("__bits"), F.bitmap_bit_position(slot)), F.lit(False))

    alone = scanned.where(~may_repeat).select(
        *[F.col(c) for c in docs.columns],
        F.struct(doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")).alias(into),
    )
    read_in_full = scanned.where(may_repeat).select(
        *[F.col(c) for c in docs.columns], F.sha2(normalised(text), 256).alias("__digest")
    )
    groups = read_in_full.groupBy(F.col("__digest").alias("__group")).agg(
        F.max(doc_id).alias("__keep_id"), F.count(F.lit(1)).alias("__size")
    ).checkpoint()
    kept = F.coalesce(doc_id == F.col("__keep_id"), F.col("__keep_id").isNull())
    copies = read_in_full.join(groups, F.col("__digest") == F.col("__group")).select(
        *[F.col(c) for c in docs.columns],
        F.struct(F.col("__keep_id").alias("keep_id"), F.col("__size").alias("group_size"), kept.alias("kept")).alias(into),
    )
    return alone.unionByName(copies)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of copies, the one with the largest id."""
    marked = mark_exact_copies(docs, id_col, text_col, into="__copies")
    return marked.where("__copies.kept").select(*docs.columns)
