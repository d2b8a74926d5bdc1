"""The stages of the corpus pipeline and all of them together.  All texts are made up for the tests, the insults as well."""

import random
import uuid

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"xx": ["blor", "grem", "stov", "plin", "dorn", "kest"], "yy": ["aiou", "oeia", "uola", "iele", "eoua", "iaoe"]}


def frame(spark, texts):
    """``texts`` are pairs of a text and its language, numbered from 0."""
    return spark.createDataFrame([(i, t, lang, None, None) for i, (t, lang) in enumerate(texts)], SCHEMA)


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    texts = []
    for i in range(300):
        lang = "xx" if i % 3 else "yy"
        words = rng.choices(WORDS[lang], k=60)
        words[::5] = [f"{w}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.choice('aeiou')}" for w in words[::5]]
        if i % 10 == 0:
            words[30] = "grubbelig"
        texts.append((" ".join(words[:30]) + ". " + " ".join(words[30:]) + ".", lang))
    # An exact copy but for capitals, a near copy, and texts without a letter.
    return texts + [(texts[1][0].upper(), "xx"), (texts[2][0] + " plin", "xx"), ("12 34", None), (None, None), ("", "xx")]


def test_unwanted_languages_go_and_missing_ones_are_named(spark):
    texts = [(" ".join(WORDS[lang]), lang) for lang in ("xx", "yy")] * 20 + [("blor stov", None), ("oeia", None), ("1", None), (None, "xx")]
    docs = frame(spark, texts)
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, "", ["xx"]).collect()}
    assert kept == {i: "xx" for i in [*range(0, 40, 2), 40]}
    assert ids(corpus_pipeline.keep_languages(spark, docs, "")) == set(range(42))


def test_texts_with_letters_stay_where_no_document_names_its_language(spark):
    docs = frame(spark, [("Blor grem", None), (None, None), ("12\u00b2 !", None), ("", None), ("\u65e5\u672c", None)])
    assert ids(corpus_pipeline.keep_languages(spark, docs, "")) == {0, 4}


def test_all_stages_keep_clean_documents_whole(spark, scratch_dir, corpus):
    folder = f"{scratch_dir}/corpus-{uuid.uuid4().hex}"
    docs = frame(spark, corpus)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.range(300).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") % 10 == 0).cast("int").alias("toxic")).write.parquet(
        f"{folder}/labels.parquet"
    )
    toxic = ids(docs) - ids(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert toxic == set(range(0, 300, 10))
    assert ids(docs) - ids(corpus_pipeline.drop_exact_copies(spark, docs, folder)) == {1, 303}
    assert len(ids(docs) & {2, 301} - ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) & {2, 301}) == 1
    packed = corpus_pipeline.run(spark, folder)
    places = packed.collect()
    left = {r.doc_id for r in places}
    assert not left & (toxic | {302, 303, 304}) and len(left) >= 265
    for sequence in {r.sequence_id for r in places}:
        own = sorted((r.offset, r.length) for r in places if r.sequence_id == sequence)
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 2048
