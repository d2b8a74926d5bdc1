"""Best-fit packing of documents into training sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest; everything
shorter stays in one piece.  Pieces, without their texts, are dealt to partitions at random,
so that each sees lengths of every kind however the corpus is ordered, and packed in rounds:

* every partition packs its own pieces, the longest first, each into the fullest
  sequence that still has room;
* sequences that are nearly full are done.  Of the others, a partition hands on only those
  that could still gain: its short ones (at most half full, of which best fit leaves one) and
  as many of its emptiest ones as there are short ones to come.  A fuller sequence could
  take none that an emptier one can't, so nothing is lost by closing it;
* the sequences handed on by several partitions meet as items of the next round, and so
  on up a tree, until one partition is left.

What is handed on has a fixed bound for each partition, so no task ever holds more than
its own share and a few sequences of its neighbours.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.token_cache import PartEncoder, share_file
from martcraft.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces that a task packs at a time, and partitions whose open sequences meet in the next round.
PIECES_PER_TASK = 250_000
FAN_IN = 16

_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself where
    it is visible, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(data: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON file; gives the same ids as the tokenizers library."""
    spec = json.loads(data)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = _byte_characters()
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("packing", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _encoder(name: str) -> PartEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        tokenizer = read_tokenizer(file.read())
    return PartEncoder(lambda text: tokenizer.encode(text, allowed_special="all"))


def cut_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """``(id, piece, start, length, ids)``: the tokens of each document, cut where it is longer than ``size``.

    A document ends with the token 0.  Of a cut document all pieces but the first are
    full.  A NULL text is an empty one, so it has the end token alone.
    """
    name = share_file(docs.sparkSession, tokenizer_path)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(name)
        for batch in batches:
            rows, pieces, starts, data = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text) + end
                total = len(ids) // 4
                borders = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for piece, (start, stop) in enumerate(zip(borders, borders[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    data.append(ids[4 * start : 4 * stop])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()), pa.array([len(d) // 4 for d in data], pa.int64()),
                    pa.array([zlib.crc32(d) for d in data], pa.int64()), pa.array(data, pa.binary()),
                ],
                ["id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each item and its place there; the longest items come first.

    Each goes where it leaves the least room.  A bit mask of the rooms that occur finds
    the place without a search.
    """
    chosen, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = {}
    rooms, count = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bins = with_room[room]
            target = bins.pop()
            if not bins:
                rooms ^= 1 << room
        else:
            target, room, count = count, size, count + 1
        chosen[item], offset[item] = target, size - room
        if room > length:
            with_room.setdefault(room - length, []).append(target)
            rooms |= 1 << room - length
    return chosen, offset


def _still_open(filled: np.ndarray, size: int, partners: int) -> np.ndarray:
    """The sequences that could still gain from others: all up to half full, and the emptiest of the rest."""
    order = np.argsort(filled, kind="stable")
    short = int((2 * filled <= size).sum())
    chosen = np.zeros(len(filled), bool)
    chosen[order[: short + partners]] = True
    return chosen & (filled < size)


def _pack(frame: pd.DataFrame, size: int, first_id: int, partners: int) -> pd.DataFrame:
    """One round: pack whole sequences of ``frame`` and mark those that stay open."""
    items, row_item = np.unique(frame["sequence_id"].to_numpy(), return_inverse=True)
    lengths = np.bincount(row_item, frame["length"].to_numpy(), len(items)).astype(np.int64)
    chosen, offset = best_fit(lengths, size)
    filled = np.bincount(chosen, lengths).astype(np.int64)
    return frame.assign(
        offset=frame["offset"].to_numpy() + offset[row_item],
        sequence_id=first_id + chosen[row_item],
        open=_still_open(filled, size, partners)[chosen[row_item]],
    )


def _next_round(size: int, level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs the open sequences that meet in a group of partitions; the last round leaves none open."""

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        packed = _pack(frame, size, (level << 56) + (int(key[0]) << 24), FAN_IN).assign(part=key[0])
        return packed.assign(open=False) if last else packed

    return pack


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, without gaps.

    ``pieces`` needs a column ``length``, from 1 to ``size``.  Sequence ids are unique
    but not consecutive.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    placed_columns = [*pieces.columns, "sequence_id", "offset"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema = f"{kinds}, sequence_id long, offset long, open boolean, part long"

    def first_round(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, packed = TaskContext.get().partitionId(), 0

        def pack(held: list[pd.DataFrame]) -> pd.DataFrame:
            frame = pd.concat(held, ignore_index=True)
            frame = frame.assign(sequence_id=np.arange(len(frame)), offset=0)
            # Ids of later rounds start at 1 << 56, which leaves room for 16 million partitions.
            return _pack(frame, size, (part << 32) + packed, FAN_IN).assign(part=part)

        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= PIECES_PER_TASK:
                yield pack(held)
                packed += sum(map(len, held))
                held = []
        if any(map(len, held)):
            yield pack(held)

    # Rows that are equal in every column go together, which changes nothing.
    dealt = pieces.repartition(F.xxhash64(*pieces.columns))
    placed = dealt.mapInPandas(first_round, schema).checkpoint()
    done = placed.where("NOT open").select(placed_columns)
    still_open = placed.where("open")
    level = 1
    while True:
        parts = still_open.agg(F.max("part")).first()[0]
        if parts is None:
            return done
        last = parts < FAN_IN
        merged = (
            still_open.groupBy(F.floor(F.col("part") / FAN_IN).alias("group"))
            .applyInPandas(_next_round(size, level, last), schema).checkpoint()
        )
        done = done.union(merged.where("NOT open").select(placed_columns))
        if last:
            return done
        still_open = merged.where("open")
        level += 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, sequence_id, offset)``: where every piece of every document lies.

    The pieces' token ids are those of ``cut_documents``.  Rows that repeat an id are
    packed as documents of their own, as are rows without one.  Other columns are not
    read; an empty table needs no sequence.
    """
    checkpoint_root(docs.sparkSession)
    # Written before packing, so that an executor needs one Python process for each core, not two.
    return pack_pieces(cut_documents(docs, tokenizer_path, id_col, text_col, size).drop("ids").checkpoint(), size)
