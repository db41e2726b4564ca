"""Held-out accuracy of the language classifier, and odd rows."""

from __future__ import annotations

import pandas as pd

from ratecraft.llm.language_id import document_languages, fit_languages, language, language_sample


def test_languages_of_held_out_documents(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, large_dir).join(docs, "doc_id").where("held_out and lang_pred != 'und'").toPandas()
    right = rows["lang"] == rows["lang_pred"]
    assert len(rows) > 2000 and right.mean() > 0.98
    assert right[rows["accepted"]].mean() >= right.mean()
    assert rows["score"].between(0, 1).all()


def test_short_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(language_sample(docs))
    lines = docs.selectExpr("lang", "substring(text, 200, 60) text").where("length(text) = 60")
    rows = lines.select("lang", language(lines, model).alias("told")).select("lang", "told.*").toDF("truth", "lang", "score", "accepted").toPandas()
    assert (rows["truth"] == rows["lang"]).mean() > 0.9


def test_odd_texts(spark, odd_dir):
    model = fit_languages(language_sample(spark.read.parquet(f"{odd_dir}/documents.parquet")))
    texts = [(None, 1), ("", 1), ("12 _ ?!", 1), ("x", 1), ("中", 1), ("das ist " * 100_000, 1)]
    odd = spark.createDataFrame(texts, "text string, score int")
    got = [r[0] for r in odd.select(language(odd, model)).collect()]
    assert [r["lang"] == "und" for r in got] == [True, True, True, False, False, False]
    assert [r["score"] for r in got[:3]] == [0, 0, 0] and not got[0]["accepted"]
    assert odd.limit(0).select(language(odd, model)).count() == 0


def test_few_labels():
    assert fit_languages(pd.DataFrame({"text": [None], "lang": ["en"]})).predict("word") == ("und", 0.0)
    assert fit_languages(pd.DataFrame({"text": ["a word"], "lang": ["en"]})).predict("word") == ("en", 1.0)
    two = fit_languages(pd.DataFrame({"text": ["the word", "das Wort"], "lang": ["en", "de"]}))
    assert two.predict("the")[0] == "en" and two.predict("das")[0] == "de"
