"""Turn documents into fill-in-the-middle training texts.

A document is cut in three at random places and its parts reordered around sentinels, so
that a model learns to write a middle between a given beginning and end.

Cuts fall between characters, but texts are stored as UTF-8, where characters differ in
length.  A learned index finds the byte of a cut: straight lines, fitted to the offsets of
all character boundaries of a batch of texts within an error bound, predict an offset from
a boundary's rank, and the stored difference at that rank, one byte each, makes it exact.
Texts are cut and joined as bytes and never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.text import filled

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Most bytes that a line may be off before rounding; the differences then fit in one byte.
MAX_ERROR = 126
# Boundaries are found in this many bytes at a time, which bounds the memory for long texts.
BLOCK_BYTES = 2**20


class BoundaryIndex:
    """The byte offset of each character boundary of UTF-8 ``data``, by the boundary's rank."""

    def __init__(self, data: np.ndarray, max_error: int = MAX_ERROR, block_bytes: int = BLOCK_BYTES):
        if not 0 < max_error <= MAX_ERROR:
            raise ValueError(f"max_error must be from 1 to {MAX_ERROR}")
        self._first: list[int] = []  # rank at which each line starts
        self._origin: list[int] = []  # offset there
        self._slope: list[float] = []
        self._off: list[np.ndarray] = []  # true less predicted offset
        rank = 0
        for base in range(0, len(data), block_bytes):
            # Every byte but the second to fourth of a character starts one.
            offsets = np.flatnonzero((data[base : base + block_bytes] & 0xC0) != 0x80) + base
            self._fit(offsets, rank, max_error)
            rank += len(offsets)
        self._fit(np.array([len(data)]), rank, max_error)
        self._lines = np.array(self._first), np.array(self._origin), np.array(self._slope)
        self._differences = np.concatenate(self._off)

    def _fit(self, offsets: np.ndarray, rank: int, max_error: int) -> None:
        """Add lines for ``offsets``, each reaching as far as one slope keeps within the error bound."""
        start = 0
        while start < len(offsets):
            low, high, stop, reach = 1.0, 4.0, start + 1, 1024
            while stop < len(offsets):
                ahead = np.arange(stop, min(stop + reach, len(offsets))) - start
                rise = offsets[stop : stop + reach] - offsets[start]
                lows = np.maximum.accumulate(np.maximum((rise - max_error) / ahead, low))
                highs = np.minimum.accumulate(np.minimum((rise + max_error) / ahead, high))
                within = len(ahead) if lows[-1] <= highs[-1] else int(np.argmax(lows > highs))
                if within:
                    low, high = float(lows[within - 1]), float(highs[within - 1])
                    stop += within
                if within < len(ahead):
                    break
                reach *= 2
            slope = (low + high) / 2
            self._first.append(rank + start)
            self._origin.append(int(offsets[start]))
            self._slope.append(slope)
            line = offsets[start] + np.rint(np.arange(stop - start) * slope).astype(np.int64)
            self._off.append((offsets[start:stop] - line).astype(np.int8))
            start = stop

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The byte offsets of the boundaries with these ranks."""
        first, origin, slope = self._lines
        line = np.searchsorted(first, ranks, "right") - 1
        predicted = origin[line] + np.rint((ranks - first[line]) * slope[line]).astype(np.int64)
        return predicted + self._differences[ranks]

    @property
    def lines(self) -> int:
        return len(self._lines[0])


def _number(doc_id: Column, seed: int, group: int) -> Column:
    """One of the eight unsigned 32-bit numbers in the SHA-256 of the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each starts, with the end of the last."""
    _, borders, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    borders = np.frombuffer(borders, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, borders = _utf8(batch.column("text"))
        index, whole = BoundaryIndex(data), memoryview(data)
        counts = batch.column("n").to_numpy()
        before = np.cumsum(counts) - counts
        cut_1, cut_2 = (index.offsets(before + batch.column(name).to_numpy()) for name in ("cut_1", "cut_2"))
        output = []
        for form, start, a, b, stop in zip(batch.column("form").to_pylist(), borders, cut_1, cut_2, borders[1:]):
            prefix, middle, suffix = whole[start:a], whole[a:b], whole[b:stop]
            if form == PLAIN:
                parts = [whole[start:stop]]
            elif form == PREFIX_FIRST:
                parts = [PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]
            else:
                parts = [SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle]
            output.append(b"".join(parts))
        kept = [batch.column(name) for name in ("id", "n", "form", "cut_1", "cut_2")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(output, pa.binary()).view(pa.string())], ["id", "n", "form", "cut_1", "cut_2", "output"]
        )


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
    percent: int = 90, percent_suffix_first: int = 20,
) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)``: each document as a training text.

    ``percent`` of the documents are cut in three, each cut being equally likely anywhere,
    the ends included.  Of these, ``percent_suffix_first`` begin with the suffix (form
    ``spm``), the others with the prefix (``psm``); the middle comes last.  All others are
    ``plain``: unchanged, with NULL for the lengths.  So are empty texts and those that
    contain a sentinel, which could not be told from the ones added.  ``n`` counts
    characters (code points).

    The choice depends only on the seed and the id, so rows that repeat an id are treated
    alike.  A NULL text is an empty one, a NULL id an empty id.  An empty table gives an
    empty one.  Other columns are not read.
    """
    text, doc_id, n = filled(F.col(text_col)), F.col(id_col), F.col("n")
    clashes = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (n == 0) | clashes | (_number(F.col("id"), seed, 2) % 100 >= percent)
    order = F.when(_number(F.col("id"), seed, 3) % 100 < percent_suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cuts = [_number(F.col("id"), seed, group) % (n + 1) for group in (0, 1)]
    planned = docs.select(doc_id.alias("id"), text.alias("text")).withColumn("n", F.char_length("text").cast("long"))
    planned = planned.select(
        "id", "text", "n", F.when(plain, PLAIN).otherwise(order).alias("form"),
        F.least(*cuts).alias("cut_1"), F.greatest(*cuts).alias("cut_2"),
    )
    kind = docs.schema[id_col].dataType.simpleString()
    written = planned.mapInArrow(_rearrange, f"id {kind}, n long, form string, cut_1 long, cut_2 long, output string")
    cut = F.col("form") != PLAIN
    return written.select(
        "id", "n", "form", F.when(cut, F.col("cut_1")).alias("prefix_chars"),
        F.when(cut, F.col("cut_2") - F.col("cut_1")).alias("middle_chars"), "output",
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    ahead, middle = (F.split_part(output, F.lit(MIDDLE), F.lit(part)) for part in (1, 2))
    prefix = F.split_part(F.split_part(ahead, F.lit(PREFIX), F.lit(2)), F.lit(SUFFIX), F.lit(1))
    suffix = F.split_part(F.split_part(ahead, F.lit(SUFFIX), F.lit(2)), F.lit(PREFIX), F.lit(1))
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))
