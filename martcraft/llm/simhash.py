"""Near duplicates by SimHash fingerprints and an inverted index of their bytes.

A fingerprint has 64 bits, one per bit position of its shingles' hashes: set if most
hashes set it.  Two fingerprints that differ in at most 3 bits differ in at most 3 of
their 8 bytes, so they share at least 5 bytes in place.  The index therefore counts
shared positional bytes by lists for each choice of 5 positions and their values: being
on one list is a tally of 5 or more.  Fewer shared bytes never bring a pair together,
however large the corpus, and the 24 bits left free bound every list at 2**24
fingerprints.  Pairs on a list are then verified by the bits that differ.

Equal fingerprints enter the index once, and each list gives links from a cluster's
members to one of them, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.components import connected_components
from martcraft.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HASH_SEED = 42
_BYTES = 8
# Hashes whose bits are counted at once; bounds memory for very long texts.
_BLOCK = 65_536
# Lists up to this length compare each pair; longer ones look up every allowed difference.
_PAIRWISE = 2_048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at white space.  A text with fewer words than
    a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, _BLOCK):
        size = min(_BLOCK, count - start)
        hashes = np.fromiter((digest(next(shingles), _HASH_SEED) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, simhash)`` per row; the fingerprint's 64 bits as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("simhash"))


def _join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]``; a set's label is its least index."""
    while len(a):
        ra, rb = label[a], label[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(label, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def _link_lists(keys: np.ndarray, prints: np.ndarray, free: np.ndarray, distance: int) -> np.ndarray:
    """For each entry the least entry of its cluster; entries of a list are neighbours.

    ``keys`` numbers the list of each entry and ``free`` has its free bits set.
    """
    label = np.arange(len(keys))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left = np.repeat(sizes, sizes) - (np.arange(len(keys)) - np.repeat(starts, sizes)) - 1
    left[np.repeat(sizes > _PAIRWISE, sizes)] = 0
    rows, step = np.flatnonzero(left), 1
    while len(rows):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        _join_sets(label, near, near + step)
        step += 1
        rows = rows[left[rows] >= step]
    for start, size in zip(starts[sizes > _PAIRWISE], sizes[sizes > _PAIRWISE]):
        own = prints[start : start + size]
        order = np.argsort(own)
        ranked = own[order]
        bits = [np.uint64(1 << i) for i in range(64) if int(free[start]) >> i & 1]
        for flips in range(1, distance + 1):
            for chosen in combinations(bits, flips):
                other = ranked ^ np.bitwise_xor.reduce(chosen)
                at = np.minimum(np.searchsorted(ranked, other), size - 1)
                hit = np.flatnonzero(ranked[at] == other)
                _join_sets(label, start + order[hit], start + order[at[hit]])
    return label


def link_near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect the same fingerprints as all pairs within ``max_distance``.

    ``prints(node, simhash)`` has each fingerprint once.  A cluster of m fingerprints
    on one list gives m - 1 links instead of all its pairs.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError("max_distance must be from 0 to 7 bits")
    masks = [
        sum(0xFF << 8 * position for position in kept)
        for kept in combinations(range(_BYTES), _BYTES - max_distance)
    ]
    lists = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("simhash").bitwiseAND(F.lit(_signed(m))).alias("shared"))
        for i, m in enumerate(masks)
    ])
    entries = prints.select("node", "simhash", F.inline(lists))
    free_bits = np.array([~m & (1 << 64) - 1 for m in masks], np.uint64)

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the list that may go on in the next batch

        def linked(frame: pd.DataFrame) -> pd.DataFrame:
            choice, shared = frame["choice"].to_numpy(), frame["shared"].to_numpy()
            keys = np.cumsum(np.r_[0, (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])])
            own = np.ascontiguousarray(frame["simhash"].to_numpy()).view(np.uint64)
            label = _link_lists(keys, own, free_bits[choice], max_distance)
            moved = np.flatnonzero(label != np.arange(len(label)))
            nodes = frame["node"].to_numpy()
            return pd.DataFrame({"a": nodes[moved], "b": nodes[label[moved]]})

        for frame in frames:
            if frame.empty:
                continue
            held.append(frame)
            choice, shared = frame["choice"].iloc[-1], frame["shared"].iloc[-1]
            if (held[0]["choice"].iloc[0], held[0]["shared"].iloc[0]) == (choice, shared):
                continue
            block = pd.concat(held)
            last = (block["choice"] == choice) & (block["shared"] == shared)
            yield linked(block[~last])
            held = [block[last]]
        if held:
            yield linked(pd.concat(held))

    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = prints.schema["node"].dataType.simpleString()
    return (
        entries.repartition(partitions, "choice", "shared")
        .sortWithinPartitions("choice", "shared")
        .mapInPandas(links, f"a {kind}, b {kind}")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(id, simhash, component_id)`` per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id that links lead to, the document's own
    included.  NULL and blank texts have fingerprint 0 and are linked like others.  A
    row without an id gets the component of its text.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("node")).checkpoint()
    groups = connected_components(link_near_fingerprints(distinct.where("node IS NOT NULL"), max_distance))
    named = distinct.join(groups, "node", "left").select(
        F.col("simhash").alias("__simhash"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, F.col("simhash") == F.col("__simhash")).select("id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the least id.

    Rows without an id stay, since nothing tells which of them a group's own row is.
    """
    found = near_duplicates(docs, id_col, text_col)
    dropped = found.where("id <> component_id").select(F.col("id").alias("__dropped")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("__dropped"), "left_anti")
