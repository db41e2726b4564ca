"""Exact duplicates against SQL, with clashing digests and odd rows."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from ratecraft.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, duplicate_documents, exact_duplicates

ROWS = [(1, "a", 0), (2, "a", 0), (3, "A", 0), (4, None, 1), (5, "", 1), (6, "b" * 100_000, 1), (7, "b" * 100_000, 1),
        (7, "b" * 100_000, 1), (None, "a", 1), (None, "alone", 1)]
COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def expected():
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(text or "", []).append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t, _ in ROWS), key=str)


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest int")
    got = exact_duplicates(docs).select(*COLUMNS).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected()
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_a_digest_are_told_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest int")
    got = exact_duplicates(docs, digest=lambda text: F.when(text == "A", "x").otherwise("y"), salts=3).select(*COLUMNS)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected()


def test_whole_table_matches_sql(spark, data_dir):
    got = duplicate_documents(spark, data_dir).collect()
    with duckdb.connect() as con:
        con.sql(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'")
        assert sorted(tuple(r) for r in got) == sorted(con.sql(DUPLICATE_DOCUMENTS_SQL).fetchall())
