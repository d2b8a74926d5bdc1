"""Byte-level BPE encoding in linear time, and decoding.

BPE merges the pairs of a text's bytes in the order in which they were learnt.  The
same tokens are found without merging: a sequence of tokens is the BPE encoding exactly
if each two neighbours are, on their own, the encoding of their joint bytes.  So the
encoder takes the longest token at each position, goes to shorter ones while a token
doesn't fit its left neighbour, and steps back when none fits.  Positions from which no
way led on are remembered, so each is tried once.  Whether two tokens fit is worked out
once from the order of merges at their border, and remembered too.

The longest token at a position comes from the trie of an Aho-Corasick automaton, which
reads text; each byte stands as the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.token_cache import PartEncoder, share_file

# The pattern that the vocabulary was learnt with; each match is encoded by itself.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and a number on each line."""
    pairs = (line.split() for line in data.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._matches = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._matches.add_word(token, rank)
        self._most = max(map(len, self._ranks), default=0)
        # The longest token that each start of a token begins with.
        self._within: dict[str, int | None] = {"": None}
        for token in self._ranks:
            for size in range(1, len(token) + 1):
                start = token[:size]
                if start not in self._within:
                    self._within[start] = self._ranks.get(start, self._within[start[:-1]])
        self._shorter = {rank: self._within[token[:-1]] for token, rank in self._ranks.items()}
        self._fits = lru_cache(maxsize=200_000)(self._fit)
        self._left_of_border = lru_cache(maxsize=None)(partial(self._edge, side=-1))
        self._right_of_border = lru_cache(maxsize=None)(partial(self._edge, side=0))

    def merge(self, piece: bytes, below: int | None = None) -> list[bytes]:
        """BPE by its definition: merge the lowest-ranked pair, the leftmost first, until none is left.

        With ``below``, only merges of a lower rank are done.
        """
        end = len(self.ranks) if below is None else below
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, end) for a, b in zip(parts, parts[1:])]
            least = min(ranked)
            if least >= end:
                break
            at = ranked.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that stood at a token's left (0) or right (-1) edge while it was merged,
        each with the rank of the merge that ended it."""
        part, ended, found = self.tokens[rank], len(self.ranks), []
        while True:
            found.append((part, ended))
            if len(part) == 1:
                return found
            ended = self.ranks[part]
            part = self.merge(part, ended)[side]

    def _fit(self, left: int, right: int) -> bool:
        """Whether no merge across their border comes before those that make up the two tokens.

        Of two merges with the same rank the left one comes first.
        """
        for a, a_ended in self._left_of_border(left):
            for b, b_ended in self._right_of_border(right):
                across = self.ranks.get(a + b)
                if across is not None and across < a_ended and across <= b_ended:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text, most = piece.decode("latin-1"), self._most
        longest, within, shorter = self._matches.longest_prefix, self._within, self._shorter
        fits, tokens = self._fits, self.tokens
        chosen: list[int] = []
        untried: dict[int, int | None] = {}
        at = 0
        while at < len(text):
            if at in untried:
                token = untried[at]
            else:
                ahead = text[at : at + most]
                token = within[ahead[: longest(ahead)]]
            while token is not None and chosen and not fits(chosen[-1], token):
                token = shorter[token]
            if token is None:
                untried[at] = None
                at -= len(tokens[chosen.pop()])
            else:
                untried[at] = shorter[token]
                chosen.append(token)
                at += len(tokens[token])
        return chosen

    def encode(self, text: str) -> list[int]:
        return [i for piece in self._split(text) for i in self.encode_piece(piece.encode("utf-8", "replace"))]


def _ranks(name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(name), "rb") as file:
        return read_ranks(file.read())


@lru_cache(maxsize=1)
def _encoder(name: str, pattern: str) -> PartEncoder:
    return PartEncoder(ByteBpe(_ranks(name), pattern).encode)


@lru_cache(maxsize=1)
def _tokens(name: str) -> list[bytes]:
    """The bytes of each token id."""
    ranks = _ranks(name)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _encoded(batches: Iterator[pa.RecordBatch], encoder: PartEncoder) -> Iterator[pa.RecordBatch]:
    """``(id, ids)`` of batches of ``(id, text)``."""
    for batch in batches:
        found = [encoder(text) for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
        ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, ids)], ["id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Batches of ``(id, ids)`` with the bytes that the ids stand for."""
    for batch in batches:
        lists = batch.column("ids")
        ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
        texts = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])


def _ids_and_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """The two columns to encode, and the type of the ids."""
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow, docs.schema[id_col].dataType.simpleString()


def encode_documents(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``(id, ids)`` per row: the token ids of the whole text, none for an empty or NULL one.

    ``ranks_path`` is the vocabulary's rank file.  No string in a text counts as a
    special token.  Other columns are not read.
    """
    name = share_file(docs.sparkSession, ranks_path)
    narrow, kind = _ids_and_texts(docs, id_col, text_col)
    return narrow.mapInArrow(lambda batches: _encoded(batches, _encoder(name, pattern)), f"id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded(id, ids)`` with ``decoded``, the bytes that the ids stand for; none for NULL."""
    name = share_file(encoded.sparkSession, ranks_path)
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(
        lambda batches: _decoded(batches, _tokens(name)), f"id {kind}, ids array<int>, decoded binary"
    )


def encode_and_decode_documents(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``(id, ids, decoded)``: as ``decode_documents`` of ``encode_documents``, in one pass.

    A task then runs one Python process instead of two, and the ids cross to Python once.
    """
    name = share_file(docs.sparkSession, ranks_path)
    narrow, kind = _ids_and_texts(docs, id_col, text_col)
    return narrow.mapInArrow(
        lambda batches: _decoded(_encoded(batches, _encoder(name, pattern)), _tokens(name)),
        f"id {kind}, ids array<int>, decoded binary",
    )
