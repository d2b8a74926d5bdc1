"""Language identification from words, with shorter and shorter letter sequences for unknown ones.

A word seen in training has a log frequency in each language.  An unseen word is judged
by the longest of its letter sequences that training knows: all of five letters if any
is known, else all of four, and so on.  A document's score for a language is the sum
over its words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.sampling import sample_each
from martcraft.llm.text import filled
from martcraft.session import checkpoint_root

UNKNOWN = "und"
# For each language; every word of these documents is learnt.
TRAINING_DOCS = 2_000
LONGEST_SEQUENCE = 5
_WORD = re.compile(r"[^\W\d_]+")
_MAX_CACHED = 150_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words and of letter sequences."""

    languages: tuple[str, ...]
    words: dict[str, int]  # rows of word_logs
    word_logs: np.ndarray
    sequences: dict[str, int]  # rows of sequence_logs
    sequence_logs: np.ndarray

    def of_word(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.word_logs[known]
        marked = f"<{word}>"
        for size in range(LONGEST_SEQUENCE, 0, -1):
            starts = range(len(marked) - size + 1)
            found = [self.sequences[s] for i in starts if (s := marked[i : i + size]) in self.sequences]
            if found:
                return self.sequence_logs[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class _Scorer(dict):
    """Row numbers of words in a growing table of scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.of_word(word)
        self[word] = row
        return row

    def score(self, text: str | None) -> tuple[str, float]:
        text = text or ""
        # Signs such as superscript digits count as word characters but not as letters.
        if not self.model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = _WORD.findall(text.lower())
        if len(self) > _MAX_CACHED:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = np.bincount(rows, minlength=len(self)) @ self.table[: len(self)] if len(rows) > len(self) else (
            self.table[rows].sum(axis=0, dtype=np.float64)
        )
        chance = np.exp(total - total.max())
        best = int(np.argmax(chance))
        return self.model.languages[best], float(chance[best] / chance.sum())


def _log_frequencies(counts: dict[str, np.ndarray], languages: int) -> tuple[dict[str, int], np.ndarray]:
    """The row of each key, and each row's log frequency per language less their mean."""
    table = np.array(list(counts.values())).reshape(-1, languages) + 0.5
    logs = np.log(table / table.sum(axis=0)).astype(np.float32)
    return {key: row for row, key in enumerate(counts)}, logs - logs.mean(axis=1, keepdims=True)


def model_of_counts(languages: Sequence[str], counts: pd.DataFrame) -> LanguageModel:
    """The model of ``counts(word, lang, n)``."""
    at = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(at)))
    sequences: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(at)))
    for word, lang, n in counts[["word", "lang", "n"]].itertuples(index=False):
        words[word][at[lang]] += n
        marked = f"<{word}>"
        for size in range(1, LONGEST_SEQUENCE + 1):
            for i in range(len(marked) - size + 1):
                sequences[marked[i : i + size]][at[lang]] += math.log1p(n)
    if not at:
        return LanguageModel((), {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    return LanguageModel(tuple(languages), *_log_frequencies(words, len(at)), *_log_frequencies(sequences, len(at)))


def fit_language_model(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
    training_docs: int = TRAINING_DOCS,
) -> LanguageModel:
    """A model of the languages named in ``lang_col``; rows where it is NULL are left out.

    Of each language it learns every word in the whole texts of about ``training_docs``
    documents, so that a rare language is learnt beside frequent ones.  Words are counted
    in Spark.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    checkpoint_root(docs.sparkSession)
    words = sample_each(labelled.select(id_col, lang_col, text_col), lang_col, id_col, training_docs).select(
        F.col(lang_col).alias("lang"),
        F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0))).alias("word"),
    )
    counts = words.groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    found = counts.toPandas()
    return model_of_counts(sorted(found["lang"].unique()), found)


def language_of(model: LanguageModel, text: Column, spark) -> Column:
    """``(lang, score)`` of a text column: the likeliest language and its share of the likelihood.

    A NULL text, or one without any letter, has language ``und`` and score 0.
    """
    shared = spark.sparkContext.broadcast(model)  # the words of a bounded sample and their sequences
    scorers: list[_Scorer] = []

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(_Scorer(shared.value))
        return pd.DataFrame([scorers[0].score(t) for t in texts], columns=["lang", "score"])

    # Else Spark would predict once to filter by the result and once more to select it.
    return predict.asNondeterministic()(filled(text))
