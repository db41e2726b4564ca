"""Exact de-duplication of documents whose groups of copies may be huge.

Copies are combined three times, each time by digest *and* full text: inside a
map task (Spark's partial aggregation), then across tasks within a salt of the
digest, then across the salts. A text that a third of the corpus repeats thus
reaches the last step as one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import corpus_table, stored

SALTS = 32

#: The same result in SQL, for comparison.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def text_sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = text_sha256, salts: int = SALTS,
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and digest.

    Texts are equal when their characters are. The row with the largest id of a
    group stays. A null text counts as empty. A null id never wins over an id;
    if all ids of a group are null, ``keep_id`` is null and all count as kept.
    Rows that repeat an id and its text are one document: all carry the same
    decision. An empty table gives an empty result; other columns are ignored.

    ``digest`` only routes the rows. Texts that share a digest but differ are
    told apart by comparing them in full.
    """
    if not 1 <= salts <= 62:
        raise ValueError("salts must lie between 1 and 62")
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc_id", "text", digest(F.col("text")).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    by_salt = keyed.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    winners = by_salt.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salt_bits"),
    )
    found = stored(winners.select("digest", "keep_id", "group_size", "salt_bits"), "text-groups")
    # A digest with several rows here stands for several texts.
    clashing = found.groupBy("digest").count().where("count > 1").select("digest")
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"]
    if clashing.isEmpty():
        return _decided(keyed.drop("text"), found, salts).select(*columns)
    alone = _decided(keyed.drop("text").join(clashing, "digest", "left_anti"), found, salts)
    mixed = keyed.join(clashing, "digest", "left_semi")
    compared = mixed.join(winners.drop("salt_bits"), ["digest", "text"])
    return alone.select(*columns).unionByName(compared.select(*columns))


def _decided(rows: DataFrame, groups: DataFrame, salts: int) -> DataFrame:
    """Give each row its group's winner; a group has one row for each salt that its rows carry."""
    per_salt = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).where(
        F.expr("(shiftright(salt_bits, salt) & 1L) = 1")
    )
    return rows.join(per_salt.drop("salt_bits"), ["digest", "salt"])


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")
