"""Unions of many DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by column name of many DataFrames, paired up as a balanced tree.

    Chaining ``unionByName`` one at a time re-analyses an ever larger plan at
    every step; pairing keeps the plan shallow and the analysis cheap.
    """
    if not parts:
        raise ValueError("nothing to union")
    level = list(parts)
    while len(level) > 1:
        nxt = [a.unionByName(b) for a, b in zip(level[::2], level[1::2])]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]
