"""Targets against a plain water-filling loop; the mix holds what the targets ask for, evenly spread."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from ratecraft.llm.source_mix import document_mix, mix_sources, mixed_documents, source_targets, word_count


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Share out by weight, cap, and share the rest again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    goal, left, still = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while still:
        unit = left / sum(w[s] for s in still)
        full = {s for s in still if unit * w[s] >= repeats * sizes[s]}
        for s in full or still:
            goal[s] = repeats * sizes[s] if full else unit * w[s]
        if not full:
            break
        left -= sum(goal[s] for s in full)
        still -= full
    return goal


SIZES = {"a": 100_000, "b": 3_000, "é": 40_000, "😀": 25_000, "zero": 0, None: 12_000, "c": 70_000}


@pytest.fixture(scope="module")
def sizes(spark):
    rows, i = [], 0
    for source, total in SIZES.items():
        while total > 0:
            words = min(total, 1 + (i * 7919) % 900)
            rows.append((i, source, words, "extra"))
            total -= words
            i += 1
    rows += [(i, "zero", 0, None), (i + 1, "a", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long, target string")


def test_targets_match_plain_sharing(sizes):
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    assert got == pytest.approx(plain_targets(SIZES))


def test_mix_takes_the_targets_evenly(sizes):
    mix, targets = mix_sources(sizes, block_words=64)
    goal = {r["source"]: r["target"] for r in targets.collect()}
    rows = mix.collect()
    taken, by_doc, early = defaultdict(int), defaultdict(int), defaultdict(int)
    last = max(r["slot"] for r in rows)
    for r in rows:
        taken[r["source"]] += r["stop"] - r["start"]
        by_doc[r["doc_id"], r["repeat"]] += r["stop"] - r["start"]
        early[r["source"]] += (r["stop"] - r["start"]) * (r["slot"] <= last / 4)
    for source, target in goal.items():
        assert abs(taken[source] - target) <= 4 * 64
        assert abs(early[source] - target / 4) <= 6 * 64
    size = {r["doc_id"]: r["size"] for r in sizes.collect()}
    assert all(n <= size[i] for (i, _), n in by_doc.items())
    again, _ = mix_sources(sizes.repartition(5), block_words=64)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert mix_sources(sizes.limit(0))[0].count() == 0


def test_small_sources_take_their_whole_target(spark):
    rows = [(0, "large", 100_000)] + [(i, f"small{i:02}", 20 + 9 * i) for i in range(1, 40)] + [(40, None, 30)]
    mix, targets = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    taken, slots = defaultdict(int), defaultdict(set)
    for r in mix.collect():
        taken[r["source"]] += r["stop"] - r["start"]
        slots[r["slot"]].add((r["source"], r["block"]))
    assert all(len(blocks) == 1 for blocks in slots.values())
    assert dict(taken) == {r["source"]: math.ceil(r["target"]) for r in targets.collect()}


def test_mixed_documents_follow_the_schedule(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, "word " * (1 + i * 37 % 300)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix, _ = mix_sources(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")))
    begins = sorted((r["slot"], r["doc_id"]) for r in mix.where("start = 0").collect())
    got = [r["doc_id"] for r in mixed_documents(docs).collect()]
    slots = {}
    for slot, doc in begins:
        slots.setdefault(doc, []).append(slot)
    order = [slots[doc].pop(0) for doc in got]
    assert order == [slot for slot, _ in begins]


def test_whole_table(spark, odd_dir):
    got = document_mix(spark, odd_dir).collect()
    assert len(got) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
