"""Rare languages beside frequent ones.  All texts are made up for the tests."""

import random

from martcraft.llm import language_id
from pyspark.sql import functions as F


def test_a_language_with_one_document_is_learnt_beside_a_frequent_one(spark):
    rng = random.Random(7)
    common, rare = ["blor", "grem", "stov", "plin"], ["aiou", "oeia", "uola", "iele"]
    docs = [(i, " ".join(common * 5), "xx") for i in range(200)] + [(200, " ".join(rare), "yy")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(frame, training_docs=20)
    assert model.languages == ("xx", "yy") and set(model.words) == {*common, *rare}
    texts = [(" ".join(rng.choices(words, k=6)), lang) for words, lang in ((common, "xx"), (rare, "yy")) for _ in range(20)]
    found = spark.createDataFrame(texts, "text string, lang string").select(
        "lang", language_id.language_of(model, F.col("text"), spark)["lang"].alias("found")
    ).collect()
    assert all(row.lang == row.found for row in found)
