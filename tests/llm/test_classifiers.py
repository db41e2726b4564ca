"""Held-out accuracy of the toxicity and quality classifiers, and odd rows."""

from __future__ import annotations

import numpy as np

from ratecraft.llm.toxicity import best_cut, document_toxicity, fit_toxicity, labelled_sample, toxicity_score, widened
from ratecraft.llm.weak_quality import document_quality, estimate, good_documents


def test_toxicity_of_held_out_documents(spark, large_dir):
    got = document_toxicity(spark, large_dir)
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = got.join(labels, "doc_id").where("held_out").toPandas()
    ranks, toxic = rows["score"].rank(), rows["toxic"] == 1
    auc = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert auc > 0.92
    assert rows["predicted"][~toxic].mean() < 0.01
    assert rows["predicted"][toxic].mean() >= 0.9


def test_cut_parts_the_classes():
    scores, y = np.array([3.0, 2.0, 1.0, 1.0, -1.0, -2.0]), np.array([1.0, 1.0, 0.0, 1.0, 0.0, 0.0])
    assert best_cut(scores, y, np.ones(6)) == 0.0
    assert best_cut(scores, y, np.where(y > 0, 1.0, 9.0)) == 1.5
    assert best_cut(scores, np.zeros(6), np.ones(6)) is None
    assert best_cut(np.ones(6), y, np.ones(6)) is None


def test_letters_count_with_those_before_them_in_their_word():
    one, other = widened(b"so Losing x"), widened(b"many losers")
    assert one[12:24] == other[20:32]
    assert one[24:28] != other[32:36]
    assert len(widened(b"")) == 0


def test_toxicity_of_odd_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(*labelled_sample(docs, labels))
    odd = spark.createDataFrame([(None, 1), ("", 1), ("é" * 300_000, 2), ("word", 3)], "text string, score int")
    scores = [r[0] for r in odd.select(toxicity_score(odd, model)).collect()]
    assert all(0 <= s < 0.7 for s in scores)
    assert odd.limit(0).select(toxicity_score(odd, model)).count() == 0


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = fit_toxicity(*labelled_sample(docs, labels))
    assert 0 <= docs.select(toxicity_score(docs, model)).first()[0] <= 1


def test_quality_agrees_with_labels_it_never_saw(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = document_quality(spark, large_dir).join(labels, "doc_id").toPandas()
    assert rows["kept"][rows["quality"] == 1].mean() > 0.99
    assert rows["kept"][rows["quality"] == 0].mean() < 0.05


def test_votes_are_weighed_by_estimated_accuracy():
    rng = np.random.default_rng(4)
    truth = rng.random(20_000) < 0.8
    right = np.array([0.98, 0.95, 0.6])
    votes = np.where(rng.random((20_000, 3)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    belief = {tuple(p): b for p, b in zip(patterns.tolist(), estimate(patterns, counts), strict=True)}
    assert belief[1, 1, -1] > 0.9 and belief[-1, -1, 1] < 0.1


def test_quality_of_odd_rows(spark):
    good = "The quick brown fox number {} jumps over a lazy dog, and then it sleeps in the warm sun near our house."
    rows = [(i, good.format(i), 0.5) for i in range(40)] + [(100 + i, f"buy{i} " * 60, 0.5) for i in range(12)]
    rows += [(None, good.format(99), 0.5), (201, None, 0.5), (202, "", 0.5), (203, " \n", 0.5), (0, good.format(0), 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([*range(40), None, 0], key=str)
    assert good_documents(docs.limit(0)).count() == 0
