"""Toxicity of documents by multiple-instance learning: only whole documents carry labels.

Each sentence gets a probability from its words, and a document is toxic if any sentence
is: its probability is one minus the product of the sentences' complements (a noisy-or).
Fitting the document labels through that formula teaches the model which sentences are to
blame, so it can also point at them.

A word is described by itself and its first four and five letters, which covers
inflected and disguised forms that training has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.llm.text import filled
from martcraft.session import checkpoint_root

TRAINING_DOCS = 6_000
# A feature is used if so many documents of one label have it and its shares lie so far apart.
LEAST_DOCS = 3
STANDARD_ERRORS = 5
LIMIT = 0.7
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
_MAX_CACHED = 150_000


def _features(word: str) -> frozenset[str]:
    return frozenset((word, *(f"{word[:n]}*" for n in (4, 5) if len(word) >= n)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word features and the log odds of a sentence without any."""

    weights: dict[str, float]
    base: float


class _Words(dict):
    """The summed weights of each word's features."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        found = sum(self._weights.get(f, 0.0) for f in _features(word))
        if len(self) >= _MAX_CACHED:
            self.clear()
        self[word] = found
        return found


def _sentence_odds(words: _Words, text: str, base: float) -> np.ndarray:
    """The log odds of each sentence; a word counts once in its sentence."""
    weight = words.__getitem__
    sentences = _SENTENCE.findall(text.lower()) or [""]
    return base + np.array([sum(map(weight, set(_WORD.findall(s)))) for s in sentences], float)


def _any_toxic(log_odds: np.ndarray) -> float:
    return float(-np.expm1(-np.logaddexp(0, log_odds).sum()))


def _telling_features(sample: DataFrame) -> list[str]:
    """All features that toxic documents have clearly more or less often than others."""

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([list(set().union(*map(_features, set(_WORD.findall(t.lower()))))) for t in texts], dtype=object)

    toxic, clean = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    n_toxic, n_clean = sample.agg(toxic, clean).first()
    counts = sample.select("toxic", F.explode(features("text")).alias("feature")).groupBy("feature").agg(
        toxic.alias("toxic"), clean.alias("clean")
    )
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    error = F.sqrt(share * (1 - share + 1e-9) * (1 / n_toxic + 1 / n_clean))
    apart = F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) / error
    told = counts.where((F.greatest("toxic", "clean") >= LEAST_DOCS) & (apart > STANDARD_ERRORS))
    return sorted(row.feature for row in told.select("feature").collect())


def _fit_weights(labels: np.ndarray, sentences: list[list[list[int]]], features: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Fit the noisy-or of sentence probabilities to document labels by gradient descent.

    ``sentences`` holds the numbers of each sentence's features, for each document.
    """
    labels = np.asarray(labels, float)
    doc = np.repeat(np.arange(len(labels)), [len(own) for own in sentences])
    each = [np.asarray(found, np.int64) for own in sentences for found in own]
    n = len(each)
    sentence = np.repeat(np.arange(n), [len(found) for found in each])
    feature = np.concatenate([*each, np.zeros(0, np.int64)])
    w, base = np.zeros(features), -5.0
    m, v = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        odds = base + np.bincount(sentence, w[feature], n)
        clean = -np.bincount(doc, np.logaddexp(0, odds), len(labels))  # log of the chance that no sentence is toxic
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        # d loss / d clean: 1 - y stands for -log(clean), y for -log(1 - clean).
        slope = -(1 - labels) + labels * np.exp(clean) / toxic
        by_sentence = -slope[doc] / (1 + np.exp(-odds))
        gradient = np.r_[np.bincount(feature, by_sentence[sentence], features), by_sentence.sum()] / len(labels)
        gradient[:-1] += 1e-5 * w
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, base = w - move[:-1], base - move[-1]
    return w, float(base)


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Fit to ``texts(text, label)``, a bounded sample as of ``labelled_texts``; label 1 is toxic.

    Texts stay on the executors: the driver gets the telling features, then which of them
    each sentence has.  If all labels are alike, so are all scores.
    """
    checkpoint_root(texts.sparkSession)
    sample = texts.select(filled(F.col("text")).alias("text"), (F.col("label") > 0).alias("toxic")).checkpoint()
    kinds = {row.toxic for row in sample.select("toxic").distinct().collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, 6.0 if True in kinds else -12.0)
    names = _telling_features(sample)
    at = {name: i for i, name in enumerate(names)}

    @F.pandas_udf("array<array<int>>")
    def known_features(column: pd.Series) -> pd.Series:
        of_word: dict[str, list[int]] = {}

        def known(word: str) -> list[int]:
            if word not in of_word:
                of_word[word] = [at[f] for f in _features(word) if f in at]
            return of_word[word]

        return pd.Series([
            [sorted({f for word in set(_WORD.findall(s)) for f in known(word)}) for s in _SENTENCE.findall(text.lower()) or [""]]
            for text in column
        ], dtype=object)

    rows = sample.select(F.xxhash64("text").alias("place"), "toxic", known_features("text").alias("sentences")).collect()
    rows.sort(key=lambda r: (r.place, r.toxic))  # so that every run fits alike
    weights, base = _fit_weights(np.array([r.toxic for r in rows]), [r.sentences for r in rows], len(names))
    return ToxicityModel(dict(zip(names, weights.tolist())), base)


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic; an empty or NULL one has that of an empty sentence."""
    words: list[_Words] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not words:
            words.append(_Words(model.weights))
        return pd.Series([_any_toxic(_sentence_odds(words[0], t or "", model.base)) for t in texts], dtype=float)

    return score(text)


def toxic_sentences(
    model: ToxicityModel, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: float = 0.5
) -> DataFrame:
    """``(id, start, sentence, score)``: sentences whose own probability reaches ``limit``.

    ``start`` is the sentence's first code point in the text, from 0.
    """

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _Words(model.weights)
        for frame in frames:
            found = []
            for doc_id, text in frame[["id", "text"]].itertuples(index=False):
                for match in _SENTENCE.finditer(text or ""):
                    score = _any_toxic(_sentence_odds(words, match[0], model.base))
                    if score >= limit:
                        found.append((doc_id, match.start(), match[0], score))
            yield pd.DataFrame(found, columns=["id", "start", "sentence", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        locate, f"id {kind}, start long, sentence string, score double"
    )
