"""Classifiers by held-out accuracy, tokens by round trip, packing and link ranks by their rules.

All texts are made up for the tests, the insults as well.
"""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from martcraft.llm import byte_bpe, language_id, packing, quality, toxicity, url_filter
from martcraft.llm.sampling import labelled_texts
from martcraft.llm.text import held_out
from martcraft.llm.token_cache import PartEncoder
from pyspark.sql import functions as F

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n \n", "a  b\t c", "naïve café 日本語 🙂", "it's 12,345 they'll", "aaaa" * 5_000, "x " * 20_000,
       "<|endoftext|> ends", "tail \n", " lead", "  　x"]


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


def test_language_from_words_and_shorter_sequences(spark):
    rng = random.Random(1)
    stems = {"xx": ["blor", "grem", "stov", "plin"], "yy": ["aiou", "oeia", "uola", "iele"]}
    docs = [(i, " ".join(rng.choices(stems[lang], k=9)), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    docs += [(90, None, "xx"), (91, "12² ½ !", None), (92, "Blorgrem stovplin", None), (93, "aiouuola", None)]
    frame = table(spark, docs, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(frame.where("doc_id < 40 OR doc_id = 90"))
    found = {r.doc_id: r.l for r in frame.select("doc_id", language_id.language_of(model, F.col("text"), spark).alias("l")).collect()}
    assert all(found[i].lang == lang for i, _, lang in docs[40:80])
    assert [found[i].lang for i in (90, 91, 92, 93)] == ["und", "und", "xx", "yy"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.fit_language_model(frame.where("false")).languages == ()


def test_toxicity_learns_from_documents_and_finds_the_sentence(spark):
    rng = random.Random(2)
    plain = [f"w{i}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(60)]
    def text(bad):
        sentences = [" ".join(rng.choices(plain, k=8)) for _ in range(rng.randint(1, 12))]
        if bad:
            sentences[rng.randrange(len(sentences))] += f" grubbel{rng.choice(['a', 'en', 'ish'])}"
        return ". ".join(sentences) + "."
    labels = [i % 4 == 0 for i in range(800)]
    texts = [text(bad) for bad in labels]
    # A third kind of column called label would have made the sample ambiguous.
    docs = table(spark, [(i, t, "x") for i, t in enumerate(texts[:600])], "doc_id long, text string, label string")
    marked = table(spark, [(i, int(bad)) for i, bad in enumerate(labels[:600])], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(labelled_texts(docs, marked, "toxic", 600))
    frame = table(spark, [*enumerate(texts[600:]), (900, None), (901, "")], "doc_id long, text string")
    scores = {r.doc_id: r.s for r in frame.select("doc_id", toxicity.toxicity_of(model, F.col("text")).alias("s")).collect()}
    assert sum((scores[i] >= 0.7) == bad for i, bad in enumerate(labels[600:])) >= 196
    assert scores[900] == scores[901] < 0.5
    found = toxicity.toxic_sentences(model, frame).collect()
    assert found and all("grubbel" in r.sentence and texts[600 + r.id][r.start :].startswith(r.sentence) for r in found)


def test_quality_tells_prose_from_junk(spark):
    rng = random.Random(3)
    words = ["river", "stone", "of", "the", "light", "carries", "and", "slow"]
    good = [" ".join(rng.choices(words, k=rng.randint(20, 80))) + "." for _ in range(300)]
    junk = [" ".join([rng.choice(words).upper() + "!!"] * rng.randint(20, 80)) for _ in range(100)]
    rows = [(t, int(i < 300)) for i, t in enumerate(good + junk)]
    rng.shuffle(rows)
    frame = table(spark, rows, "text string, label int")
    trees = quality.fit_quality(table(spark, rows[:300], "text string, label int"))
    scored = frame.select("label", quality.quality_of(trees, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == r.label for r in scored]) > 0.98
    odd = table(spark, [(None,), ("",), (" \n",)], "text string").select(quality.quality_of(trees, F.col("text")).alias("s")).collect()
    assert len({r.s for r in odd}) == 1


def test_bpe_equals_its_definition_and_decodes(spark):
    with open(VOCABULARY, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("ab An'st é\n1.", k=rng.randint(0, 40))) for _ in range(400)]
    docs = table(spark, list(enumerate(texts)), "doc_id long, text string")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, VOCABULARY), VOCABULARY).collect()
    assert len(decoded) == len(texts)
    for row in decoded:
        text = texts[row.id] or ""
        assert row.ids == own.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert sorted(byte_bpe.encode_and_decode_documents(docs, VOCABULARY).collect()) == sorted(decoded)


def test_tokenizer_file_gives_the_ids_of_its_library():
    with open(TOKENIZER, encoding="utf-8") as file:
        mine = packing.read_tokenizer(file.read())
    encode = PartEncoder(lambda text: mine.encode(text, allowed_special="all"), most=10)
    theirs = Tokenizer.from_file(TOKENIZER)
    for text in ODD:
        assert np.frombuffer(encode(text), "<u4").tolist() == theirs.encode(text or "", add_special_tokens=False).ids


def test_documents_are_packed_whole_and_tightly(spark):
    rng = random.Random(5)
    texts = ODD + ["word " * rng.randint(1, 90) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(20)
    rows = packing.pack_documents(docs, TOKENIZER, size=64).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for own in pieces.values():
        own.sort()
        assert [start for _, start, _ in own] == [sum(n for *_, n in own[:i]) for i in range(len(own))]
        assert all(n == 64 for *_, n in own[1:])
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    total = sum(r.length for r in rows)
    assert max(sum(n for _, n in own) for own in places.values()) <= 64 and len(places) <= 1.02 * total / 64 + 1
    assert packing.pack_documents(docs.where("false"), TOKENIZER).count() == 0


def test_pieces_stored_by_length_are_packed_as_tightly_as_mixed_ones(spark):
    rng = random.Random(6)
    lengths = sorted([rng.randint(1, 64) for _ in range(1000)] + [36] * 1500 + [23] * 1500)
    rooms = []
    for length in reversed(lengths):
        room = min((r for r in rooms if r >= length), default=None)
        if room is None:
            room = 64
        else:
            rooms.remove(room)
        rooms.append(room - length)
    pieces = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(lengths)), 40), "id long, length long")
    places = defaultdict(list)
    for r in packing.pack_pieces(pieces, 64).collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, places.values())) == len(lengths) and len(places) == len(rooms)
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64


RULES = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "a.net", "/en/"), url_filter.Rule("allow", "good.org")]


def test_rules_then_links_judge_addresses(spark):
    pages = [
        (1, "http://x.a.net/en/1?q", None), (2, "https://A.net/de/#t", ""), (3, "//no", None), (4, None, None),
        (5, "http://good.org/", '<a href="https://friend.com/">'), (6, "http://notnet/x", None),
        (7, "http://farm.com/p", '<a HREF=\'http://spam.net/\'> <a href="/own">'), (8, "http://friend.com", None),
        (9, "http://spam.net/", None),
    ]
    found = {r.id: tuple(r)[1:] for r in url_filter.judge_urls(table(spark, pages, "page_id long, url string, html string"), RULES).collect()}
    assert found == {
        1: ("x.a.net", "/en/1", "a.net/en/", "allow"), 2: ("a.net", "/de/", "net/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("good.org", "/", "good.org/", "allow"),
        6: ("notnet", "/x", None, "allow"), 7: ("farm.com", "/p", None, "block"),
        8: ("friend.com", "", None, "allow"), 9: ("spam.net", "/", "net/", "block"),
    }


def test_spread_is_personalised_pagerank(spark):
    links = np.array([[0, 2, 1], [1, 0, 0], [0, 3, 0]], float)
    rows = [(f"h{i}", f"h{j}", int(links[i, j])) for i in range(3) for j in range(3) if links[i, j]]
    step, first = 0.85 * links / links.sum(axis=1, keepdims=True), np.array([0.15, 0, 0])
    expected = np.linalg.solve(np.eye(3) - step.T, first)
    found = url_filter.spread(
        table(spark, rows, "source string, target string, links long"), table(spark, [("h0", 2)], "host string, weight long"), 1e-9
    )
    assert {r.host: r.rank for r in found.collect()} == pytest.approx({f"h{i}": expected[i] for i in range(3)})


def test_distrust_reaches_the_far_end_of_a_chain(spark):
    pages = [(i, f"http://h{i}.com/", f'<a href="http://h{i + 1}.com/">') for i in range(30)] + [(30, "http://h30.com/", '<a href="http://spam.net/">')]
    pages += [(31, "http://spam.net/", None), (32, "http://other.com/", None)]
    found = url_filter.judge_urls(table(spark, pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.id for r in found if r.verdict == "allow"} == {32}


def test_quality_and_toxicity_without_labels(spark):
    none = table(spark, [("a b", None)], "text string, label int").where("label = 1")
    texts = table(spark, [("a b",), (None,)], "text string")
    trees, model = quality.fit_quality(none), toxicity.fit_toxicity(none)
    assert [r[0] for r in texts.select(quality.quality_of(trees, F.col("text"))).collect()] == [0.5, 0.5]
    assert all(0 <= r[0] < 0.5 for r in texts.select(toxicity.toxicity_of(model, F.col("text"))).collect())


def test_language_keeps_every_word_of_its_sample(spark):
    words = [f"{a}{b}{c}" for a in "bcdfgh" for b in "aeiou" for c in "lmnrst"]
    docs = table(spark, [(i, w, "xx") for i, w in enumerate(words)], "doc_id long, text string, lang string")
    assert set(language_id.fit_language_model(docs).words) == set(words)


def test_held_out_fold_uses_the_id_as_text(spark):
    import zlib

    got = {r.id: r.h for r in spark.range(50).select("id", held_out(F.col("id"), 5, 0).alias("h")).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)}
