"""Exact and near duplicates, repeated lines and fingerprints against brute force.

All texts are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martcraft.llm import exact_dedup, line_dedup, simhash
from martcraft.llm.components import connected_components
from martcraft.llm.cuckoo import CuckooFilter
from martcraft.llm.fingerprints import differing_paragraphs, fingerprint, likeness, paragraph_digests

SCHEMA = "doc_id long, text string, kept string, id string, component_id long"


def documents(spark, texts):
    """Texts with ids from 0 and further columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "k", "x", 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def odd_texts(seed=1):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "GAMMA", "délta", "Éta", "zeta", "θ", "iota"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(25)]
    near = [f"{t} {rng.choice(words)}" for t in base for _ in range(2)]
    return [*base, *near, *base[:5], *[base[0].upper()] * 6, None, "", " \t\n", None, "one", "One two", "x " * 70_000]


def test_exact_copies_match_grouping_by_text(spark):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    marked = exact_dedup.mark_exact_copies(documents(spark, texts), bitmap_bits=2**15).collect()
    assert len(marked) == len(texts)
    for row in marked:
        own = groups[(row.text or "").encode().lower()]
        assert tuple(row.copies) == (max(own), len(own), row.doc_id == max(own))
    kept = exact_dedup.drop_exact_copies(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert kept.columns == documents(spark, []).columns


def simhash_by_definition(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_definition(prints, distance=3):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()[:-1]
    prints = [simhash_by_definition(t) for t in texts]
    found = {r.id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].simhash & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == components_by_definition(prints)


@pytest.mark.parametrize("pairwise", [2, 2048])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, pairwise):
    """Both ways of comparing the fingerprints of one list find the same clusters."""
    monkeypatch.setattr(simhash, "_PAIRWISE", pairwise)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(15)]
    for _ in range(60):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = list(dict.fromkeys(prints))
    signed = np.array(prints, np.uint64).view(np.int64)
    choices = simhash.link_near_fingerprints(
        spark.createDataFrame([(i, int(p)) for i, p in enumerate(signed)], "node long, simhash long")
    )
    found = {r.node: r.component for r in connected_components(choices).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == components_by_definition(prints)


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(10, 90)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 91)}, **{i: 100 for i in range(100, 140)}}


def lines_by_definition(texts, least):
    key = lambda line: line.encode().strip().lower()
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    for t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < least]
        yield len(lines), len(lines) - len(kept), "\n".join(kept)


def test_repeated_lines_match_counting(spark):
    rng = random.Random(4)
    pool = ["Menu", " menu\t", "MENU", "Über uns", "über uns", "", "  ", "once", *map(str, range(40))]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(60)] + [None, "", "\n\n"]
    docs = documents(spark, texts)
    counts = line_dedup.count_lines(docs)
    filters = line_dedup.build_filters(counts, 10, shards=4)
    found = line_dedup.drop_repeated_lines(docs, counts, filters, min_docs=10, shards=4)
    assert {r.id: tuple(r)[1:] for r in found.collect()} == dict(enumerate(lines_by_definition(texts, 10)))


def test_deleting_documents_reverses_adding_them(spark):
    old, new = documents(spark, ["a\nb", "a\nc"]), documents(spark, ["a\nb", "b", "d"])
    before, more = line_dedup.count_lines(old), line_dedup.count_lines(new)
    after = line_dedup.change_counts(before, added=more)
    filters = line_dedup.build_filters(before, 2, shards=2)
    grown = line_dedup.change_filters(filters, before, after, 2, shards=2)
    for counts, known in ((after, grown), (before, line_dedup.change_filters(grown, after, before, 2, shards=2))):
        held = {r.shard: CuckooFilter.from_bytes(r.filter) for r in known.collect()}
        entries = sum(int((f.buckets > 0).sum()) for f in held.values())
        assert entries == counts.where("n_docs >= 2").count()
    restored = line_dedup.change_counts(after, removed=more)
    assert sorted(map(tuple, restored.collect())) == sorted(map(tuple, before.collect()))


def test_cuckoo_filter_finds_all_keys_and_forgets():
    keys = np.random.default_rng(5).integers(0, 2**63, 4000, np.int64).view(np.uint64)
    known = CuckooFilter.of(keys[:2000])
    assert known.might_hold(keys[:2000]).all() and known.might_hold(keys[2000:]).mean() < 0.01
    for k in keys[:1000]:
        known.discard(int(k))
    assert known.might_hold(keys[1000:2000]).all() and known.might_hold(keys[:1000]).mean() < 0.01


def test_fingerprints_recover_each_difference(spark):
    rng = random.Random(6)
    rows = [(None, None), ("", "a"), ("same\n\nsame", "same")]
    for size in (1, 5, 40, 300):
        old = [f"paragraph {rng.random()}" for _ in range(size)]
        rows += [("\n".join(old), "\n".join(old[: size - e] + [f"new {rng.random()}" for _ in range(e)])) for e in (0, 1, size)]
    old, new = F.col("x"), F.col("y")
    found = spark.createDataFrame(rows, "old string, new string").select(
        "old", "new", *[paragraph_digests(F.col(c)).alias(d) for c, d in (("old", "x"), ("new", "y"))]
    ).select("old", "new", F.size(differing_paragraphs(old, new)).alias("n"), likeness(old, new).alias("near"),
             fingerprint(old).alias("f"), fingerprint(new).alias("g"))
    for r in found.collect():
        a, b = ({p for p in (t or "").split("\n") if p.strip()} for t in (r.old, r.new))
        assert r.n == len(a ^ b) and (r.f == r.g) == (a == b)
        assert r.near == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == 0 == exact_dedup.drop_exact_copies(none).count()
    counts = line_dedup.count_lines(none)
    assert line_dedup.drop_repeated_lines(none, counts, line_dedup.build_filters(counts)).count() == 0


def test_digest_of_normalised_text(spark):
    got = documents(spark, ["ÀBc", None]).select(F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("d")).collect()
    assert {r.d for r in got} == {hashlib.sha256(t.encode()).hexdigest() for t in ("Àbc", "")}


def test_a_text_that_most_rows_share_is_split_over_tasks(spark):
    split = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4kb",
    }
    before = {key: spark.conf.get(key) for key in split}
    for key, value in split.items():
        spark.conf.set(key, value)
    try:
        texts = F.when(F.col("id") % 10 > 0, "Hot text").otherwise(F.concat(F.lit("text "), (F.col("id") / 20).cast("int")))
        marked = exact_dedup.mark_exact_copies(spark.range(0, 20_000, 1, 8).select(F.col("id").alias("doc_id"), texts.alias("text")))
        got = marked.groupBy("copies.group_size").agg(F.count_if("copies.kept").alias("kept"), F.count("*").alias("rows"))
        assert {tuple(r) for r in got.collect()} == {(18_000, 1, 18_000), (2, 1_000, 2_000)}
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
