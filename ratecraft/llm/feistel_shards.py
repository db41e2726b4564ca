"""A reproducible shuffle of rows into shards, computable from a row's number.

Rows get global numbers that depend on their ids, not on files or partitions. A
Feistel network permutes the numbers; where a result falls outside the range it
is put through again (cycle walking). Position p then belongs to shard ``p mod
shards`` at slot ``p div shards``, so shards differ by one row at most, and the
place of any row follows from its number, the row count and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.running import running_before
from ratecraft.llm.tables import corpus_table

SHARDS = 40
ROUNDS = 6
MOST_WALKS = 64


def _permute_once(x: Column, left: Column, right: Column, seed: int) -> Column:
    """A bijection of 0 .. left * right - 1: the two digits of ``x`` are shifted by hashes of each other in turn."""
    start = F.struct(F.floor(x / right).cast("long").alias("a"), F.pmod(x, right).alias("b"))

    def turn(state: Column, i: Column) -> Column:
        first = i % 2 == 0
        return F.struct(
            F.when(first, F.pmod(state["a"] + F.pmod(F.xxhash64(F.lit(seed), i, state["b"]), left), left))
            .otherwise(state["a"]).alias("a"),
            F.when(first, state["b"])
            .otherwise(F.pmod(state["b"] + F.pmod(F.xxhash64(F.lit(seed), i, state["a"]), right), right)).alias("b"),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda state: state["a"] * right + state["b"]
    )


def with_position(df: DataFrame, number: str, total: str, seed: int, name: str = "position") -> DataFrame:
    """Add ``name``: where the row numbered ``number`` of ``total`` (both long, from 0) comes in the shuffle.

    The network covers fewer than ``sqrt(total)`` numbers too many, so a number
    rarely walks at all. A row still outside after all allowed walks, which
    cannot happen up to 4,096 rows and practically never beyond, is an error.
    """
    left = F.ceil(F.sqrt(F.col(total))).cast("long")
    sized = df.withColumn("_left", left).withColumn("_right", F.ceil(F.col(total) / F.col("_left")).cast("long"))
    a, b = F.col("_left"), F.col("_right")
    walks = F.greatest(F.lit(1), F.least(F.lit(MOST_WALKS), a * b - F.col(total))).cast("int")
    walked = F.aggregate(
        F.sequence(F.lit(1), walks), F.col("_first"),
        lambda p, _: F.when(p < F.col(total), p).otherwise(_permute_once(p, a, b, seed)),
    )
    return (
        sized.withColumn("_first", _permute_once(F.col(number), a, b, seed))
        .withColumn(name, F.when(F.col("_first") < F.col(total), F.col("_first")).otherwise(walked))
        .withColumn(name, F.when(F.col(name) < F.col(total), F.col(name)).otherwise(
            F.raise_error(F.lit("a row number left the range of the shuffle")).cast("long")))
        .drop("_left", "_right", "_first")
    )


def feistel_shards(
    rows: DataFrame, id_cols: Sequence[str], shards: int = SHARDS, seed: int = 17, ties: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with two more columns: shard (int, from 0) and slot (long, gapless from 0 in each shard).

    ``id_cols`` order the rows; null ids count as a value. Rows equal in
    ``id_cols`` and ``ties`` take neighbouring numbers in any order. An empty
    table gives an empty result. Columns named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    keyed = rows.drop("shard", "slot").withColumn("_order", F.xxhash64(F.lit(seed), *id_cols, *ties))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    numbered = running_before(keyed, [], "_order", F.lit(1).cast("long"), "_number", ties=[*id_cols, *ties])
    placed = with_position(numbered.join(F.broadcast(total)), "_number", "_total", seed, "_position")
    return (
        placed.withColumn("shard", F.pmod(F.col("_position"), F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / shards).cast("long"))
        .drop("_order", "_number", "_total", "_position")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its stored size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return feistel_shards(docs, ["doc_id"], ties=["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
