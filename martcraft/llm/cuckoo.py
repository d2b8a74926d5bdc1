"""A cuckoo filter: a compact set of 64-bit keys that answers "maybe" or "no" and can forget keys."""

from __future__ import annotations

import numpy as np

_SLOTS = 4  # entries in a bucket
_KICKS = 500


class CuckooFilter:
    """Holds a 16-bit tag of each key in one of the key's two buckets.

    A key that was added is always found.  Another one is found by chance about once
    in 8,000 times.  ``discard`` must only be called for keys that were added.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of the given distinct keys, as large as they need."""
        rows = 1 << max(1, int(len(keys) / _SLOTS / 0.8)).bit_length()
        while True:
            made = cls(np.zeros((rows, _SLOTS), np.uint16))
            if all(made.add(int(k)) for k in keys):
                return made
            rows *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        tags = (keys >> np.uint64(48)).astype(np.uint16)
        tags[tags == 0] = 1  # 0 marks a free slot
        first = (keys & np.uint64(len(self.buckets) - 1)).astype(np.int64)
        return tags, first, self._other(first, tags)

    def _other(self, bucket, tag):
        return bucket ^ (np.asarray(tag).astype(np.int64) * 0x5BD1E995 & len(self.buckets) - 1)

    def add(self, key: int) -> bool:
        """Add a key; False if there is no room, and the filter must then be built anew."""
        tags, first, second = self._places(np.array([key], np.uint64))
        tag, bucket = int(tags[0]), int(first[0])
        for place in (bucket, int(second[0])):
            free = np.flatnonzero(self.buckets[place] == 0)
            if len(free):
                self.buckets[place, free[0]] = tag
                return True
        for kick in range(_KICKS):
            slot = kick % _SLOTS
            tag, self.buckets[bucket, slot] = int(self.buckets[bucket, slot]), tag
            bucket = int(self._other(bucket, tag))
            free = np.flatnonzero(self.buckets[bucket] == 0)
            if len(free):
                self.buckets[bucket, free[0]] = tag
                return True
        return False

    def discard(self, key: int) -> None:
        """Forget a key that was added."""
        tags, first, second = self._places(np.array([key], np.uint64))
        for place in (int(first[0]), int(second[0])):
            held = np.flatnonzero(self.buckets[place] == tags[0])
            if len(held):
                self.buckets[place, held[0]] = 0
                return

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        tags, first, second = self._places(keys)
        same = (self.buckets[first] == tags[:, None]) | (self.buckets[second] == tags[:, None])
        return same.any(axis=1)
