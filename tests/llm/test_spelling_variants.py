"""Near words and forms equal those of a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from ratecraft.llm.spelling_variants import near_words, spelling_variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 9))) for _ in range(700)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa"}
    n = {w: rng.randint(1, 30) for w in words}
    expected = {}
    for a, b in combinations(sorted(words), 2):
        if near(a, b):
            expected.setdefault(a, []).append(b)
            expected.setdefault(b, []).append(a)
    vocabulary = spark.createDataFrame(list(n.items()), "word string, n long")
    for index_words in (60, 100_000):
        got = {r["word"]: (r["n_near"], r["best"], r["best_n"]) for r in near_words(vocabulary, index_words).collect()}
        # Halves of words of two or three letters are empty or a single letter, so only longer ones are promised.
        for word, others in expected.items():
            if min(map(len, [word, *others])) > 3:
                best = min(others, key=lambda w: (-n[w], w))
                assert got[word] == (len(others), best, n[best]), word
        assert set(got) <= set(expected)


def test_forms_and_roots(spark):
    counts = {"spelling": 2000, "speling": 150, "spelin": 99, "spelinng": 15, "Speeling": 2, "other": 50, "straßen": 40, "strasen": 3, "strassen": 4, "lonesome": 1}
    rows = [(i, " ".join([w] * k), 0) for i, (w, k) in enumerate(counts.items())]
    rows += [(90, None, 0), (91, "", 0), (91, "", 0), (92, "12 _ ." * 50, 0), (93, "x" * 20_000 + " " + "x" * 20_000, 0)]
    got = {r["word"]: r for r in spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()}
    assert set(got) == {"spelling", "speling", "spelinng", "speeling", "straßen", "strasen", "strassen", "x" * 20_000}
    assert (got["speling"]["form"], got["speling"]["root"], got["speling"]["form_n"], got["speling"]["n_near"]) == ("spelling", "spelling", 2000, 3)
    assert (got["spelinng"]["form"], got["spelinng"]["root"]) == ("speling", "spelling")
    assert (got["spelling"]["form"], got["spelling"]["root"]) == (None, "spelling")
    assert got["strasen"]["form"] == "straßen" and got["strassen"]["form"] is None
    assert got["x" * 20_000]["n_near"] == 0
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
