"""Spelling variants and mixes against plain versions, fill-in-the-middle texts by round trip.  All texts are made up."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from martcraft.llm import fill_in_middle as fim
from martcraft.llm import source_mix, spelling
from pyspark.sql import functions as F


def near(a, b):
    """Whether two words differ by exactly one edit."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


@pytest.mark.parametrize("dictionary", [1, 40, 100_000])
def test_near_words_match_brute_force(spark, monkeypatch, dictionary):
    monkeypatch.setattr(spelling.gram_dictionary, "__defaults__", (dictionary,))
    rng = random.Random(dictionary)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(400)} | {"a" * n for n in range(6, 12)} | {"ab" * 500, "ab" * 500 + "a"}
    got = {tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string").repartition(3)).collect()}
    assert got == {(a, b) for a in words for b in words if near(a, b)}


def test_spelling_variants_follow_the_most_frequent_word(spark):
    counts = [("separate", 1000), ("seperate", 100), ("seperat", 9), ("seperats", 9), ("letters", 7), ("letterx", 7), ("lonely", 5)]
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got == {
        "separate": (None, "separate", 1000, 1, None), "seperate": ("separate", "separate", 100, 3, 1000),
        "seperat": ("seperate", "separate", 9, 2, 100), "seperats": ("seperate", "separate", 9, 2, 100),
        "letters": (None, "letters", 7, 1, None), "letterx": (None, "letterx", 7, 1, None), "lonely": (None, "lonely", 5, 0, None),
    }
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_without_regard_to_ascii_case(spark):
    docs = spark.createDataFrame([(1, "Straße STRAßE ÉCLAIR short x1longer", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    got = {tuple(r) for r in spelling.count_words(spelling.words_of(docs), min_count=1).collect()}
    assert got == {("straße", 2), ("Éclair", 1), ("longer", 1)}


def test_highest_quotients_equal_seat_by_seat(spark):
    rng = random.Random(3)
    for _ in range(200):
        votes = [rng.choice([0, 1, 5, 50, 997]) * rng.randint(1, 9) for _ in range(rng.randint(1, 9))]
        seats, limits = rng.randint(0, 60), [rng.randint(0, 30) for _ in votes]
        for most in (None, limits):
            won = [0] * len(votes)
            for _ in range(seats):
                open_to = [i for i, v in enumerate(votes) if v and (most is None or won[i] < most[i])]
                if open_to:
                    won[max(open_to, key=lambda i: (Fraction(votes[i], 2 * won[i] + 1), -i))] += 1
            got = source_mix.highest_quotients(votes, seats, most)
            assert sum(got) == sum(won) and (most is None or all(g <= m for g, m in zip(got, most)))
            # Equal quotients may go to either party.
            assert all(abs(g - w) <= 1 for g, w in zip(got, won))


def test_what_a_small_source_cannot_give_is_shared_by_weight(spark):
    assert source_mix.share_out([10, 100, 100], [5, 2, 1], 210).tolist() == pytest.approx([30, 120, 60])
    assert source_mix.share_out([0, 7], [1, 1], 7).tolist() == [0, 7]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    rows += [(None, "x y", "tiny"), (7, "one two three", "b"), (7, "one two three", "b"), (601, None, "a")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size long, key long")
    mixed = source_mix.mix_sources(docs, (5, 2, 1)).collect()
    again = source_mix.mix_sources(docs.repartition(7), (5, 2, 1)).collect()
    assert len(mixed) == len(rows) and sorted(map(str, mixed)) == sorted(map(str, again))
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert r.taken == r.copies * r.size + sum(s.stop - s.start for s in r.spans) <= 3 * r.size
        assert all(0 <= s.start < s.stop <= r.size for s in r.spans)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert taken["tiny"] == target["tiny"] == 6
    assert all(abs(taken[s] - target[s]) <= source_mix.BLOCK_WORDS for s in target)
    only_a = source_mix.mix_sources(docs, {"a": 1.0}, share=0.1).collect()
    assert {r.source for r in only_a if r.taken} == {"a"}
    assert source_mix.mix_sources(docs.where("false"), (5, 2, 1)).count() == 0


def test_taken_texts(spark):
    spans = F.array(F.struct(F.lit(1).cast("long").alias("start"), F.lit(3).cast("long").alias("stop")))
    (row,) = spark.range(1).select(source_mix.taken_texts(F.lit(" a b\tc  d"), F.lit(2), spans).alias("t")).collect()
    assert row.t == [" a b\tc  d", " a b\tc  d", "b c"]


@pytest.mark.parametrize("max_error, block", [(1, 2**20), (126, 2**20), (10, 7)])
def test_boundary_index_is_exact(max_error, block):
    rng = random.Random(5)
    text = "".join(rng.choice(["abc ", "é", "日本", "🙂", "x" * 50]) for _ in range(3_000)) + "a" * 5_000
    borders = np.cumsum([0, *(len(c.encode()) for c in text)])
    index = fim.BoundaryIndex(np.frombuffer(text.encode(), np.uint8), max_error, block)
    assert (index.offsets(np.arange(len(text) + 1)) == borders).all()
    assert fim.BoundaryIndex(np.zeros(0, np.uint8)).offsets(np.array([0])).tolist() == [0]
    assert fim.BoundaryIndex(np.frombuffer(b"a" * 100_000, np.uint8)).lines == 2  # one, and the end


def test_fill_in_middle_texts_can_be_restored(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab é日🙂\n<>PSM", k=rng.randint(1, 60))) for _ in range(500)]
    texts += [None, "", "x<P>y", "<", "long é" * 50_000]
    docs = spark.createDataFrame([(i, t, "n", "f") for i, t in enumerate(texts)], "doc_id long, text string, n string, form string")
    written = fim.fill_in_middle(docs)
    rows = written.select("*", fim.restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.id] or ""
        assert r.restored == text and r.n == len(text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        cut = r.prefix_chars + r.middle_chars
        prefix, middle, suffix = text[: r.prefix_chars], text[r.prefix_chars : cut], text[cut:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    forms = [r.form for r in rows if r.id < 500]
    assert 420 < len(forms) - forms.count("plain") < 480 and 60 < forms.count("spm") < 125
    assert {r.form for r in rows if 500 <= r.id <= 502} == {"plain"}
    assert {r.form for r in fim.fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fim.fill_in_middle(docs.where("false")).count() == 0
