"""The corpus jobs over a small folder, column by column against plain Python.  All texts and addresses are made up for the tests."""

import hashlib
import uuid
import zlib
from collections import Counter

import pytest

from martcraft.llm import jobs

from .test_duplicates import components_by_definition, simhash_by_definition

WORDS = {"xx": "blor grem stov plin dorn kest", "yy": "aiou oeia uola iele eoua iaoe"}
TEXTS = [
    *[f"{WORDS[lang]} {i % 7}\n Shared Line\t\nown {i}" for i in range(12) for lang in ("xx", "yy")],
    None, "", "Same text", "sAME TEXT", "same text", "12 34", "É shared line\n\nshared line",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    path = f"{scratch_dir}/corpus-{uuid.uuid4().hex}"
    rows = [(i, t, ("xx", "yy")[i % 2] if i < 24 else None, "label") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, label string").write.parquet(f"{path}/documents.parquet")
    urls = ["http://A.example.NET/en/x?q", "https://example.net/de/", "http://example.com/de/1", "http://b.org/fr/#a", "no address", None]
    spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def found(job, spark, folder, key="doc_id"):
    rows = job(spark, folder).collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in rows}


def test_near_duplicates(spark, folder):
    prints = [simhash_by_definition(t) for t in TEXTS]
    expected = {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components_by_definition(prints)))}
    assert found(jobs.simhash_near_duplicates, spark, folder) == expected


def test_repeated_lines(spark, folder):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip("\t\n\x0b\x0c\r "))

    lines = [(t or "").split("\n") for t in TEXTS]
    documents = Counter(k for own in lines for k in {key(line) for line in own})
    expected = {}
    for i, own in enumerate(lines):
        kept = [line for line in own if not (key(line) and documents[key(line)] >= 10)]
        expected[i] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    assert sum(dropped for _, dropped, _ in expected.values()) == 25
    assert found(jobs.repeated_line_removal, spark, folder) == expected


def test_exact_copies(spark, folder):
    got = found(jobs.exact_copies, spark, folder)
    assert len(got) == len(TEXTS)
    assert [got[i] for i in (26, 27, 28)] == [(28, 3, i == 28, sha("same text")) for i in (26, 27, 28)]
    assert (got[24], got[25], got[30]) == ((25, 2, False, sha("")), (25, 2, True, sha("")), (30, 1, True, sha("É shared line\n\nshared line")))


def test_languages(spark, folder):
    got = found(jobs.document_languages, spark, folder)
    assert all(got[i][0] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= got[i][2] <= 1 for i in range(len(TEXTS)))
    assert [got[i][1] for i in range(24)] == ["xx", "yy"] * 12
    assert {got[i][1] for i in (24, 25, 29)} == {"und"}


def test_url_verdicts(spark, folder):
    got = found(jobs.url_verdicts, spark, folder, "page_id")
    assert [got[i] for i in range(4)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("example.com", "/de/1", "example.com/de/", "block"), ("b.org", "/fr/", "org/fr/", "allow"),
    ]
    assert [got[i][:3] for i in (4, 5)] == [("", "", None)] * 2


def test_token_round_trip(spark, folder):
    got = found(jobs.token_round_trip, spark, folder)
    assert {i: row[2] for i, row in got.items()} == {i: sha(t or "") for i, t in enumerate(TEXTS)}
    assert got[24][:2] == got[25][:2] == (0, sha(""))
