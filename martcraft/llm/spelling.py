"""Group spelling variants: rare words that differ from a much more frequent one by a character.

Near words are found through an index of variable-length grams.

1. A dictionary holds the grams that occur often in the vocabulary.  Its size is bounded,
   however large the vocabulary, so every task gets it.
2. A word is decomposed into one gram from each of its characters on: the shortest that
   isn't in the dictionary.  So common beginnings grow longer and no gram has many words.
3. One edit can only touch the grams around it.  The most it can touch, wherever it falls,
   is known for each word; of any larger number of its grams some are left in every near
   word.  A word therefore looks up just its rarest grams, that many and a few more, and the
   lists are merged: words found too few times are dropped.
4. The others are compared character by character.

An edit also moves later grams by one place at most, so lists are split by the place of the
gram and the length of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.text import ascii_lower
from martcraft.session import checkpoint_root

LETTERS = r"A-Za-zÀ-ÿ"
MIN_CHARS = 6
MIN_COUNT = 5
# How many times as frequent a word must be to be the form of another.
DOMINANCE = 5
SHORTEST_GRAM, LONGEST_GRAM = 2, 6
# At most so many grams are in the dictionary that every task gets.
DICTIONARY_GRAMS = 100_000
# Grams looked up beyond the least number that can't all be touched by one edit.
MORE_GRAMS = 1
START, END = "^", "$"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(id, word)``: each run of at least ``min_chars`` letters in the texts, with A-Z lower-cased; none for NULL."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def count_words(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: how often each word occurs, of those with at least ``min_chars`` characters and occurrences enough."""
    long_enough = words.where(F.char_length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def gram_dictionary(words: DataFrame, most: int = DICTIONARY_GRAMS) -> frozenset[str]:
    """The grams that start more than one in ``most`` of all grams of the vocabulary; there are fewer than ``most``.

    Grams are taken from words between a start and an end mark.  Those of the full length
    are never extended, so they aren't in it.
    """
    marked = F.concat(F.lit(START), "word", F.lit(END))
    starts = words.select(marked.alias("word")).select(
        "word", F.explode(F.sequence(F.lit(1), F.char_length("word") - SHORTEST_GRAM + 1)).alias("start")
    )
    grams = starts.select(F.explode(F.array(
        *[F.substring(F.col("word"), F.col("start"), F.lit(n)) for n in range(SHORTEST_GRAM, LONGEST_GRAM)]
    )).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return frozenset(row.gram for row in counts.where(F.col("n") > total / most).select("gram").collect())


def decompose(word: str, frequent: frozenset[str]) -> tuple[list[str], int]:
    """The word's grams, one from each place on, and the most of them that one edit can touch."""
    marked = f"{START}{word}{END}"
    grams, changes = [], [0] * (len(marked) + 1)
    for start in range(len(marked) - SHORTEST_GRAM + 1):
        stop = start + SHORTEST_GRAM
        longest = min(start + LONGEST_GRAM, len(marked))
        while stop < longest and marked[start:stop] in frequent:
            stop += 1
        grams.append(marked[start:stop])
        changes[start] += 1
        changes[stop] -= 1
    touched = most = 0
    for change in changes:
        touched += change
        most = max(most, touched)
    return grams, most


def index_grams(words: DataFrame, frequent: frozenset[str]) -> DataFrame:
    """``(word, chars, touched, place, gram)``: every gram of every word, with what ``decompose`` says."""
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [decompose(word, shared.value) for word in batch["word"]]
            yield pd.DataFrame({
                "word": batch["word"], "chars": batch["word"].str.len(),
                "touched": [touched for _, touched in found], "grams": [grams for grams, _ in found],
            })

    split_up = words.select("word").mapInPandas(split, "word string, chars int, touched int, grams array<string>")
    return split_up.select("word", "chars", "touched", F.posexplode("grams").alias("place", "gram"))


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: every pair of ``words`` that differ by one inserted, deleted or replaced character, both ways round.

    ``words`` holds distinct words of at least ``MIN_CHARS`` characters, so that an edit
    never touches all grams.
    """
    checkpoint_root(words.sparkSession)
    grams = index_grams(words, gram_dictionary(words)).checkpoint()
    lists = grams.groupBy("gram", "place", "chars").agg(F.count(F.lit(1)).alias("many"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("many", "place", "gram"))), F.lit(1), F.first("touched") + 1 + MORE_GRAMS)
    wanted = grams.join(lists, ["gram", "place", "chars"]).groupBy("word").agg(
        F.first("chars").alias("chars"), F.first("touched").alias("touched"), rarest.alias("grams")
    )
    # Words as long as this one and those longer by a character, where grams after the edit lie a place further on.
    moved = F.array(*[
        F.struct(F.lit(more).alias("more"), F.lit(on).alias("on")) for more, on in ((0, 0), (1, 0), (1, 1))
    ])
    looked_up = wanted.select(
        F.col("word").alias("a"), "chars", (F.size("grams") - F.col("touched")).alias("least"), F.explode("grams").alias("g")
    ).withColumn("m", F.explode(moved)).select(
        "a", "least", F.col("g.gram").alias("gram"), (F.col("g.place") + F.col("m.on")).alias("place"),
        (F.col("chars") + F.col("m.more")).alias("chars"),
    )
    merged = (
        looked_up.join(grams.select(F.col("word").alias("b"), "gram", "place", "chars"), ["gram", "place", "chars"])
        .where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("found"), F.first("least").alias("least"))
        .where("found >= least")
    )
    pairs = merged.where(F.levenshtein("a", "b", 1) == 1).select("a", "b")
    return pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``forms(word, form)`` from each word ends."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of ``counts(word, n)``, whose words are distinct.

    A word's ``form`` is the most frequent of the ``n_near`` words near to it, the first in
    code point order of several; if that one isn't ``dominance`` times as frequent as the
    word, there is none.  ``root`` is where following the forms ends, the word itself if it
    has none.  An empty table gives an empty one.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint()
    others = counts.select(F.col("word").alias("b"), F.col("n").alias("n_b"))
    best = near_words(counts).join(others, "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word"))).alias("best")
    )
    clear = -F.col("best.n") >= F.col("n") * dominance
    found = counts.join(best, "word", "left").select(
        "word", F.when(clear, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
