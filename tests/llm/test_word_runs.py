"""Runs of repeated words equal those of a search through all stretches."""

from __future__ import annotations

import hashlib
import random

from ratecraft.llm.word_runs import find_runs, run_report, without_repeats, word_runs


def every_run(words):
    """All runs, by trying each period at each place."""
    n, seen = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                seen.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in seen.items())


def test_runs_equal_a_search_of_all_stretches():
    rng = random.Random(7)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 1000, ["a", "b"] * 4, ["a", "b"] * 300 + ["a"]]
    for _ in range(400):
        text = []
        while len(text) < rng.choice([5, 30, 200]):
            part = rng.choices("abc", k=rng.randint(1, rng.choice([2, 12])))
            text += part * rng.choice([1, 1, 2, 4, 9])
        texts.append(text)
    for text, runs in zip(texts, find_runs(texts), strict=True):
        assert [tuple(r) for r in runs.tolist()] == every_run(text), text


def test_one_period_of_each_run_stays():
    words = "x a b a b a b a b y".split()
    assert without_repeats(words, find_runs([words])[0]) == "x a b y"


def test_report_of_odd_rows(spark):
    long = "w1 w2 w3 " * 40_000
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "no no no no no no"), (4, "no no no no no no"), (5, long), (None, "A a A a")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, runs int, length int")
    got = {r["doc_id"]: r for r in run_report(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    for i in (1, 2, 3):
        assert got[i][1:] == (0, None, None, None, None, empty, empty)
    assert got[4][1:6] == (1, 0, 6, 1, 6000)
    assert got[4]["runs_sha256"] == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert got[4]["collapsed_sha256"] == hashlib.sha256(b"no").hexdigest()
    assert got[5][1:6] == (1, 0, 120_000, 3, 40_000_000)
    assert got[None]["n_runs"] == 0
    assert run_report(docs).count() == len(rows)
    assert run_report(docs.limit(0)).count() == 0
    assert docs.select(word_runs().alias("r")).where("r.collapsed = 'w1 w2 w3'").count() == 1
