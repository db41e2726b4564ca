"""Totals after inserts, deletes, revisions and repeated batches equal a fresh count of what is left."""

from __future__ import annotations

import base64
import os
from collections import Counter

import pytest
import tiktoken

from ratecraft.llm.token_rollup import SPLIT, TokenRollup, count_tokens, signed_changes

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def told(rollup):
    return {(r["source"], r["lang"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in rollup.totals().collect()}


def test_totals_follow_the_changes(spark, vocabulary, tmp_path):
    rows = [(i, "some words here " * (i % 5), "ab"[i % 2], None if i % 7 == 0 else "en") for i in range(60)] + [(60, None, None, None)]
    counts = count_tokens(spark.createDataFrame(rows, SCHEMA), vocabulary)
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert told(rollup) == {}
    assert rollup.commit(1, signed_changes(None, counts))
    gone, revised = counts.where("doc_id < 10"), counts.where("doc_id between 10 and 19")
    assert rollup.commit(4, signed_changes(gone, None))
    assert not rollup.commit(4, signed_changes(gone, None))
    assert not rollup.commit(1, signed_changes(gone, None))
    longer = revised.withColumn("tokens", revised["tokens"] + 5)
    assert rollup.commit(5, signed_changes(revised, longer))
    assert rollup.commit(6, signed_changes(None, counts.limit(0)))
    documents, tokens = Counter(), Counter()
    for r in counts.collect():
        if r["doc_id"] >= 10:
            key = (r["source"], r["lang"], r["tokenizer"])
            documents[key] += 1
            tokens[key] += r["tokens"] + 5 * (r["doc_id"] < 20)
    assert told(rollup) == {k: (n, tokens[k]) for k, n in documents.items()}
    assert rollup.commit(7, signed_changes(counts.where("doc_id >= 20").union(longer), None))
    assert told(rollup) == {}


def test_long_white_space_is_counted(spark, vocabulary):
    def counts(texts):
        rows = spark.createDataFrame([(i, t, "a", "en") for i, t in enumerate(texts)], SCHEMA)
        return [r["tokens"] for r in count_tokens(rows, vocabulary).orderBy("doc_id").collect()]

    assert min(counts([" " * 2_000_000 + "a", "a" + "\n" * 2_000_000, " " * 2_000_000])) > 1
    texts = [f"{a}{space * 12_000}{b}" for a in ("", "end.", "x ") for b in ("", "word", "\x1f", "5") for space in (" ", "\n", " \t")]
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert counts(texts) == [len(whole.encode_ordinary(t)) for t in texts]


def test_a_broken_attempt_is_not_read(spark, vocabulary, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    one = count_tokens(spark.createDataFrame([(1, "x", "a", "en")], SCHEMA), vocabulary)
    (tmp_path / "batch-000000000009-broken").mkdir()
    assert rollup.commit(9, signed_changes(None, one))
    assert told(rollup) == {("a", "en", "byte_bpe_50k"): (1, 1)}


def test_a_late_batch_is_added_once(spark, tmp_path):
    def batch(documents):
        return spark.createDataFrame([("a", "en", "v", 10, 1)] * documents, "source string, lang string, tokenizer string, tokens long, sign int")

    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.commit(1, batch(1)) and rollup.commit(3, batch(2))
    assert rollup.commit(2, batch(4))
    assert told(rollup) == {("a", "en", "v"): (7, 70)}
    assert not any(rollup.commit(n, batch(8)) for n in (1, 2, 3))
    assert rollup.commit(4, batch(16))
    assert told(rollup) == {("a", "en", "v"): (23, 230)}
