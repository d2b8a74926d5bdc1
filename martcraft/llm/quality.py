"""Quality of documents, judged by boosted trees over statistics of the text.

The statistics describe form, not content: how long words and lines are, how often words
repeat, which kinds of characters occur, and how unlike each other a document's lines
are, since junk is often mixed with good text.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.boosting import Trees, fit_trees

TRAINING_DOCS = 12_000
LIMIT = 0.3

# The kinds of bytes whose shares are statistics: capitals, small letters, digits, white
# space, sentence marks, other ASCII signs, and bytes of characters outside ASCII.
_KINDS = np.full(256, 6)
_KINDS[:128] = 5
for _kind, _chars in enumerate((rb"[A-Z]", rb"[a-z]", rb"[0-9]", rb"\s", rb"[.,;:?'\"-]")):
    _KINDS[[c for c in range(128) if re.fullmatch(_chars, bytes([c]))]] = _kind
_N_KINDS = 7


def _shares(data: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.bincount(_KINDS, counts, _N_KINDS) / max(1, len(data))


def statistics(text: str | None) -> np.ndarray:
    """The statistics of a whole text, all 0 for one without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(3 * _N_KINDS + 11)
    lines = [line for line in data.split(b"\n") if line.strip()]
    by_line = np.array([_shares(line) for line in lines])
    distinct = set(words)
    sizes = np.fromiter(map(len, words), float, len(words))
    return np.r_[
        _shares(data), by_line.min(axis=0), by_line.max(axis=0),
        np.log(len(words)), np.log(len(lines)), len(words) / len(lines),
        len(distinct) / len(words), sum(map(eq, words, words[1:])) / len(words),
        sizes.mean(), sizes.std(), sizes.max(),
        len(set(lines)) / len(lines), data.count(b"|") / len(words), data.count(b".") / len(words),
    ]


def fit_quality(texts: DataFrame) -> Trees:
    """Fit to ``texts(text, label)``, a bounded sample as of ``labelled_texts``; label 1 is good.

    The statistics are taken on the executors, so only they reach the driver.  Without any
    text to learn from, every text is as likely good as not.
    """

    @F.pandas_udf("array<double>")
    def measured(column: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in column])

    sample = texts.select(measured("text").alias("row"), F.col("label").cast("int").alias("label")).toPandas()
    rows = np.array(sample["row"].tolist(), float).reshape(len(sample), len(statistics(None)))
    return fit_trees(rows, sample["label"].to_numpy())


def quality_of(trees: Trees, text: Column) -> Column:
    """The probability that a text is good; NULL and blank texts are judged by statistics of 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        return pd.Series(trees.probability(np.array([statistics(t) for t in texts])))

    return score(text)
