"""The shuffle is a permutation, even over shards, repeatable and independent of how rows are stored."""

from __future__ import annotations

import pytest

from ratecraft.llm.feistel_shards import document_shards, feistel_shards, with_position


@pytest.mark.parametrize("total", [1, 2, 3, 5, 17, 1000, 4099])
def test_positions_are_a_permutation(spark, total):
    rows = spark.range(total).selectExpr("id AS n", f"CAST({total} AS BIGINT) AS total")
    got = [r["position"] for r in with_position(rows, "n", "total", seed=5).orderBy("n").collect()]
    assert sorted(got) == list(range(total))
    if total >= 1000:
        near = sum(abs(a - b) < total / 10 for a, b in zip(got, got[1:], strict=False))
        assert near < 0.3 * total  # neighbours are spread: about 19 % of random pairs lie that close


def test_odd_rows_keep_their_columns_and_fill_every_slot(spark):
    rows = [(i, "x", 1) for i in range(50)] + [(None, None, 2)] * 3 + [(7, "x", 1)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = feistel_shards(docs, ["doc_id"], shards=10)
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    places = sorted((r["shard"], r["slot"]) for r in got.collect())
    assert places == [(s, k) for s in range(10) for k in range(6 if s < 7 else 5)]
    assert feistel_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_places_do_not_depend_on_partitions(spark, data_dir):
    first = {r["doc_id"]: (r["shard"], r["slot"]) for r in document_shards(spark, data_dir).collect()}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").repartition(13).selectExpr(
        "doc_id", "crc32(coalesce(text, '')) AS text_crc32", "octet_length(coalesce(text, '')) + 16L AS size")
    again = feistel_shards(docs, ["doc_id"], ties=["text_crc32", "size"])
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in again.collect()} == first
