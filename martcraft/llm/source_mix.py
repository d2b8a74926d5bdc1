"""Mix the sources of a corpus to target weights.

Each source aims at a share of the mix.  Where a source is too small for its share it is
repeated, up to a limit, and the others take over what it can't give.  The mix is handed
out in blocks of equally many words, one after the other to the source with the highest
quotient of its target and the odd number that follows twice its blocks so far (the
Sainte-Laguë method).  The blocks of a source are dealt to shards of the corpus in the same
way, by the words that a shard has of the source.  Each shard then chooses its blocks by a
seed, without looking at any other shard.

There are about as many shards as documents in each, so neither a shard nor the list of a
source's shards grows faster than the square root of the corpus.  The driver sees one
number for each source.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Mapping, Sequence
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.text import WHITE_SPACE, filled
from martcraft.session import checkpoint_root

BLOCK_WORDS = 64
MAX_REPEATS = 3
_WORD = f"[^{WHITE_SPACE}]+"
_SPANS = "array<struct<start: long, stop: long>>"


def highest_quotients(votes: Sequence[float], seats: int, limits: Sequence[int] | None = None) -> np.ndarray:
    """How many of ``seats`` each party gets by the Sainte-Laguë method, with ``limits`` on them.

    Equal quotients go to the party named first.  If all parties reach their limit, the
    other seats stay free; a party without votes gets none.
    """
    votes = np.asarray(votes, float)
    limits = np.full(len(votes), seats) if limits is None else np.asarray(limits, np.int64)
    sure = seats - len(votes) / 2
    won = np.zeros(len(votes), np.int64)
    if sure > 0 and votes.sum() > 0:
        # All quotients from this one on are among the highest, whatever the rounding.
        won = np.minimum(np.floor(votes * sure / votes.sum() + 0.5).astype(np.int64), limits)
    left = seats - int(won.sum())
    open_to = [(-v / (2 * s + 1), i) for i, (v, s, most) in enumerate(zip(votes, won, limits)) if v > 0 and s < most]
    heapq.heapify(open_to)
    while left > 0 and open_to:
        _, party = heapq.heappop(open_to)
        won[party] += 1
        left -= 1
        if won[party] < limits[party]:
            heapq.heappush(open_to, (-votes[party] / (2 * won[party] + 1), party))
    return won


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_REPEATS) -> np.ndarray:
    """Targets by weight that add up to ``total``, none above ``most`` times the source's size.

    What a source can't take is shared by the others, again by weight.
    """
    bounds, weights = np.asarray(sizes, float) * most, np.asarray(weights, float)
    targets, full = np.zeros(len(bounds)), np.zeros(len(bounds), bool)
    while not full.all():
        each = max(total - bounds[full].sum(), 0) / weights[~full].sum()
        targets = np.where(full, bounds, weights * each)
        above = ~full & (targets > bounds)
        if not above.any():
            break
        full |= above
    return np.where(full, bounds, targets)


def _spread_over_shards(cells: pd.DataFrame, wanted: int, block: int) -> pd.DataFrame:
    """One source's shards with the whole copies and the further words that each gives."""
    cells = cells.sort_values("shard", ignore_index=True)
    words = cells["words"].to_numpy(np.int64)
    copies, rest = divmod(wanted, int(words.sum())) if words.any() else (0, 0)
    extra = highest_quotients(words, rest // block, words // block) * block
    # Less than a block, or what shards of less than a block have: given by those with words to spare.
    spare = np.minimum(np.cumsum(words - extra), rest - extra.sum())
    return cells[["shard"]].assign(copies=copies, extra=extra + np.diff(spare, prepend=0))


def _choose(words: int, extra: int, block: int, seed: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen words of a row of ``words`` start and stop: blocks in random order, ``extra`` words in all."""
    starts = np.arange(0, words, block)
    lengths = np.minimum(block, words - starts)
    order = np.random.default_rng(seed).permutation(len(starts))
    before = np.cumsum(lengths[order]) - lengths[order]
    taken = np.empty_like(lengths)
    taken[order] = np.clip(extra - before, 0, lengths[order])
    starts, taken = starts[taken > 0], taken[taken > 0]
    stops = starts + taken
    joined = starts[1:] == stops[:-1]
    return starts[np.r_[True, ~joined][: len(starts)]], stops[np.r_[~joined, True][: len(stops)]]


def _cut_to_documents(sizes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of documents laid end to end: how many each has, and where they start and stop in it."""
    ends = np.cumsum(sizes)
    begins = ends - sizes
    first, last = np.searchsorted(stops, begins, "right"), np.searchsorted(starts, ends, "left")
    many = np.where(sizes > 0, last - first, 0)
    row = np.repeat(np.arange(len(sizes)), many)
    span = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[row]
    return many, np.maximum(starts[span], begins[row]) - begins[row], np.minimum(stops[span], ends[row]) - begins[row]


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.0,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """``(id, source, size, source_size, target, copies, spans, taken)``: what the mix takes of every document.

    The mix has ``share`` times the words of the corpus.  ``weights`` maps sources to
    weights, or lists weights for the sources by name in code point order, NULL last, and
    starts over when it ends.  ``target`` is what the document's source aims at, with at
    most ``max_repeats`` copies of anything.  The mix takes the document ``copies`` times as
    a whole and once more the words in ``spans``, counted from 0; ``taken`` counts them all.

    The same rows give the same mix, however they are stored.  Rows that repeat an id are
    documents of their own; a NULL text is an empty one, of which nothing is taken; a NULL
    source is a source.  An empty table gives an empty mix.  Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = F.regexp_count(filled(F.col(text_col)), F.lit(_WORD)).cast("long")
    shards = max(1, ceil(sqrt(docs.count())))
    measured = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("key"), size.alias("size")
    ).withColumn("shard", F.pmod(F.xxhash64("id", "size"), F.lit(shards))).checkpoint()
    cells = measured.groupBy("key", "shard").agg(F.sum("size").alias("words")).checkpoint()
    sizes = {row.key: row.words for row in cells.groupBy("key").agg(F.sum("words").alias("words")).collect()}
    sources = sorted(sizes, key=lambda key: (key == "", key))
    named = [key[1:] if key else None for key in sources]
    if isinstance(weights, Mapping):
        weight = [weights.get(name, 0) for name in named]
    else:
        weight = [weights[i % len(weights)] for i in range(len(sources))]
    have = [sizes[key] for key in sources]
    targets = share_out(have, weight, share * sum(have), max_repeats) if sources else np.zeros(0)
    full = targets >= np.asarray(have) * max_repeats
    open_targets = np.where(full, 0, targets)
    blocks = highest_quotients(open_targets, round(open_targets.sum() / block_words))
    plan = {
        key: (size, float(target), size * max_repeats if at_limit else min(int(won) * block_words, size * max_repeats))
        for key, size, target, at_limit, won in zip(sources, have, targets, full, blocks)
    }

    def spread(group: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        size, target, wanted = plan[group[0]]
        return _spread_over_shards(cells, wanted, block_words).assign(key=group[0], source_size=size, target=target)

    quotas = cells.groupBy("key").applyInPandas(
        spread, "shard long, copies long, extra long, key string, source_size long, target double"
    )

    def take(rows: pa.Table, quotas: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [("key", "ascending"), ("id", "ascending"), ("size", "ascending")]))
        quota = {q["key"]: q for q in quotas.to_pylist()}
        shard, sizes = rows["shard"][0].as_py(), rows["size"].to_numpy()
        keys = rows["key"].combine_chunks().dictionary_encode()
        many, starts, stops, of_source, at = [], [], [], [], 0
        for key, n in zip(keys.dictionary.to_pylist(), np.bincount(keys.indices)):
            own, q = sizes[at : at + n], quota[key]
            chosen = _choose(int(own.sum()), q["extra"], block_words, (seed, shard, zlib.crc32(key.encode())))
            for found, part in zip((many, starts, stops), _cut_to_documents(own, *chosen)):
                found.append(part)
            of_source += [q] * n
            at += n
        offsets = np.r_[0, np.cumsum(np.concatenate(many))]
        starts, stops = np.concatenate(starts), np.concatenate(stops)
        words = np.r_[0, np.cumsum(stops - starts)]
        copies = np.array([q["copies"] for q in of_source])
        spans = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["start", "stop"])
        return pa.table({
            "id": rows["id"], "key": rows["key"], "size": rows["size"],
            "source_size": pa.array([q["source_size"] for q in of_source], pa.int64()),
            "target": pa.array([q["target"] for q in of_source], pa.float64()), "copies": pa.array(copies, pa.int64()),
            "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            "taken": pa.array(copies * sizes + words[offsets[1:]] - words[offsets[:-1]], pa.int64()),
        })

    kind = measured.schema["id"].dataType.simpleString()
    mixed = measured.groupBy("shard").cogroup(quotas.groupBy("shard")).applyInArrow(
        take, f"id {kind}, key string, size long, source_size long, target double, copies long, spans {_SPANS}, taken long"
    )
    source = F.when(F.col("key") != "", F.expr("substring(key, 2)"))
    return mixed.select("id", source.alias("source"), "size", "source_size", "target", "copies", "spans", "taken")


def taken_texts(text: Column, copies: Column, spans: Column) -> Column:
    """The texts that a mix takes of a document: its copies, then the words of each span."""
    words = F.regexp_extract_all(filled(text), F.lit(_WORD), F.lit(0))
    parts = F.transform(spans, lambda s: F.array_join(
        F.slice(words, (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int")), " "
    ))
    return F.concat(F.array_repeat(text, copies.cast("int")), parts)
