"""Edit distances against the plain table; planted items with edits are found, other texts are left alone."""

from __future__ import annotations

import random

from ratecraft.llm.decontaminate import benchmark_matches, clean_documents, contaminated_documents, least_edits


def plain_least_edits(pattern, text):
    above = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row = [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != t)))
        above = row
    return min(above), above.index(min(above))


def test_distance_matches_the_plain_table():
    rng = random.Random(1)
    for _ in range(3000):
        pattern = [rng.randrange(4) for _ in range(rng.randrange(1, 80 if rng.random() < 0.1 else 9))]
        text = [rng.randrange(4) for _ in range(rng.randrange(0, 20))]
        assert least_edits(pattern, text) == plain_least_edits(pattern, text)


def test_edited_items_are_found(spark):
    rng = random.Random(2)

    def word():
        return f"w{rng.randrange(400)}"

    items = [(i, " ".join(word() for _ in range(12 + 4 * i))) for i in range(12)] + [(50, "too short"), (51, None), (52, "")]
    rows, expected = [(900, None, 1), (901, "", 1), (902, "too short", 1), (903, " ".join(word() for _ in range(60_000)), 1)], {902: [(50, 0, 2, 0)]}
    for i, text in items[:12]:
        for edits in (0, int(0.15 * len(text.split())), int(0.15 * len(text.split())) + 3):
            words = text.upper().split()
            for at in rng.sample(range(1, len(words) - 1), edits):
                words[at] = "changed"
            before = [word() for _ in range(rng.randrange(50))]
            rows.append((len(rows), "\n".join([*before, *words, *(word() for _ in range(20))]), 1))
            expected[rows[-1][0]] = [(i, len(before), len(before) + len(words), edits)] if edits <= 0.15 * len(words) else []
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches int")
    assert {r["matches"] for r in clean_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()} == {1}
    got = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in got.collect():
        assert [tuple(m) for m in row["matches"]] == expected.get(row["doc_id"], []), row["doc_id"]
    clean = clean_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {r[0] for r in rows} - {i for i, m in expected.items() if m and i != 902}
    blocks = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=700)
    for row in blocks.collect():
        assert sorted(tuple(m) for m in row["matches"]) == sorted(expected.get(row["doc_id"], [])), row["doc_id"]


def test_short_items_are_found_word_for_word(spark):
    items = [(n, " ".join(f"q{n}x{k}" for k in range(n))) for n in range(1, 9)] + [(40, " ".join(f"long{k}" for k in range(40)))]
    rows, expected = [], {}
    for n, text in items:
        words = text.split()
        changed = [*words[:-1], "other"]
        for version, edits in ((words, 0), (changed, 1)):
            rows.append((len(rows), " ".join(["some", "text", *version, "and", "more"])))
            expected[rows[-1][0]] = [(n, edits)] if edits <= 0.15 * n else []
    rows.append((len(rows), "q3x0 q3x1 q3x2 q1x0 Q3X0 q3x1\nq3x2 q3x0 q3x1"))
    expected[rows[-1][0]] = [(3, 0), (1, 0), (3, 0)]
    docs, table = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: [(m["item_id"], m["edits"]) for m in r["matches"]] for r in benchmark_matches(docs, table).collect()}
    assert got == expected
    assert {r["doc_id"] for r in clean_documents(docs, table).collect()} == {
        i for i, m in expected.items() if all(item < 3 for item, _ in m)}


def test_whole_table_finds_every_plain_copy(spark, data_dir):
    items = [" ".join(r["text"].split()) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()]
    texts = {r["doc_id"]: " ".join((r["text"] or "").split()) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    copied = {i for i, text in texts.items() if any(item in text for item in items)}
    got = {r["doc_id"] for r in contaminated_documents(spark, data_dir).where("contaminated").collect()}
    assert copied and copied <= got and len(got - copied) < 0.01 * len(texts)
