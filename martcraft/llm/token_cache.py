"""Fast tokenisation of prose: cut texts where no token can cross, and remember each part's ids.

Byte-level BPE vocabularies split a text before a space that stands alone between two
other characters, because such a space begins the next token.  Parts between lone
spaces are therefore encoded independently, and since words recur, mostly looked up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

_ADJACENT_SPACES = re.compile(r"\s\s")
_BEFORE_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# Parts remembered for each worker, in two halves: when the newer one is full, the older
# one is forgotten, and parts that recur move over.  About 200 bytes each.
MAX_PARTS = 300_000


class _Known(dict):
    def __init__(self, encode: Callable[[str], Iterable[int]], lead: str, most: int):
        super().__init__()
        self._encode, self._lead, self._half = encode, lead, most // 2
        self._older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self._older.get(part)
        if ids is None:
            ids = array("I", self._encode(self._lead + part)).tobytes()
            if len(part) > 63:
                return ids
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[part] = ids
        return ids


class PartEncoder:
    """Encodes whole texts with ``encode``, a function from a text to its token ids."""

    def __init__(self, encode: Callable[[str], Iterable[int]], most: int = MAX_PARTS):
        self._after_space = _Known(encode, " ", most)
        self._whole = _Known(encode, "", most // 10)

    def __call__(self, text: str | None) -> bytes:
        """The token ids as unsigned 32-bit numbers; none for NULL."""
        if not text:
            return b""
        if _ADJACENT_SPACES.search(text):
            return b"".join(map(self._whole.__getitem__, _BEFORE_LONE_SPACE.split(text)))
        first, *others = text.split(" ")
        start = self._whole[first] if first else b""
        return start + b"".join(map(self._after_space.__getitem__, others))


def share_file(spark: SparkSession, path: str) -> str:
    """Give every executor a copy of a vocabulary file; returns its name for ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]
