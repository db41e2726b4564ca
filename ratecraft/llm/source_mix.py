"""Mix text sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot t looks up the point
``frac(t * golden ratio)`` in the sources' cumulative shares, which spreads each
source evenly over the sequence. Sources that got too few points for all their
blocks, as small ones may, have the missing slots at the end. The k-th slot of a
source takes the k-th block of words from that source's shuffled documents; a
source larger in the mix than in the corpus starts its documents over, twice at
most. Read by slot, the corpus has every source in its share from the first
stretch to the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.running import running_before
from ratecraft.llm.tables import corpus_table, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
CELLS = 1024
GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Per source: source, source_size and target, the words the mix should take.

    The sources, in code-point order with null last, take ``weights`` in turn
    and split ``share`` times all words by them. No target exceeds
    ``most_repeats`` times its source; what a source can't hold goes to the
    others by weight. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    weighed = totals.withColumn("w", F.element_at(turn, (F.row_number().over(order) - 1) % len(weights) + 1)).select(
        "source", "source_size", "w", (F.col("source_size") * float(most_repeats)).alias("cap"),
        (F.sum("source_size").over(everything) * float(share)).alias("wanted"),
    )
    # Sources fill up in the order of cap per weight: one is full if an equal split among those still open exceeds it.
    filling = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(onward)
    full = weighed.withColumn("full", F.col("cap") <= F.col("w") * level)
    held = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    still = F.sum(F.when(~F.col("full"), F.col("w"))).over(everything)
    return full.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.col("w") * (F.col("wanted") - held) / still).alias("target"),
    )


def _slots(spark: SparkSession, targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: slot, source and block, the slot's rank among those of its source.

    Each source has a slot for every block that its target begins.
    """
    through = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").select(
        "source", "target", (F.sum("target").over(through) / wanted).alias("high"), (F.col("target") / wanted).alias("part")
    ).withColumn("low", F.col("high") - F.col("part"))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    count = int(-(-total // block_words))
    # Looking a point up by its cell keeps the join on equal keys, however many sources there are.
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.greatest(F.col("low"), F.lit(0.0)) * CELLS).cast("int"),
        F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)).cast("int"))))
    last = F.col("high") >= 1.0 - 1e-12
    points = spark.range(count).select(F.col("id").alias("slot"), F.expr(f"(id + 1) * {GOLDEN}D % 1D").alias("u"))
    looked_up = points.withColumn("cell", F.floor(F.col("u") * CELLS).cast("int")).join(cells, "cell").where(
        (F.col("u") >= F.col("low")) & ((F.col("u") < F.col("high")) | last)
    )
    # Slot numbers take the place of hashed bits: moved up so that the running total's buckets are stretches of slots.
    bits = max(1, count.bit_length())
    ordered = looked_up.select("slot", "source", F.shiftleft(F.col("slot"), 64 - bits).alias("_at"))
    ranked = running_before(ordered, ["source"], "_at", F.lit(1).cast("long"), "block").drop("_at")
    got = looked_up.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("got"))
    short = shares.join(got, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", F.coalesce("got", F.lit(0)).alias("got"), F.ceil(F.ceil("target") / block_words).alias("need")
    ).where("got < need")
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    added = short.withColumn("first", F.lit(count) + F.coalesce(F.sum(F.col("need") - F.col("got")).over(earlier), F.lit(0))).withColumn(
        "block", F.explode(F.sequence(F.col("got"), F.col("need") - 1))
    ).select((F.col("first") + F.col("block") - F.col("got")).alias("slot"), "source", "block")
    return ranked.unionByName(added)


def mix_sources(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, seed: int = 29,
) -> tuple[DataFrame, DataFrame]:
    """The mix and its targets, from one row per document: doc_id, source, size in words.

    The mix has a row for each stretch of a document that a slot takes: slot,
    source, block, doc_id, repeat (0 for the first time through the source),
    start and stop (words of the document, stop exclusive). Documents without
    words take no part; a null source is a source. Repeated rows are separate
    documents. The same input gives the same mix.
    """
    spark = sizes.sparkSession
    targets = stored(source_targets(sizes, weights, share, most_repeats), "mix-targets")
    slots = _slots(spark, targets, block_words)
    laid = running_before(
        sizes.select("doc_id", "source", "size").where("size > 0").withColumn("_h", F.xxhash64(F.lit(seed), "doc_id", "size")),
        ["source"], "_h", F.col("size"), "_from", ties=["doc_id", "size"],
    )
    goal = targets.select(F.col("source").alias("_source"), "source_size", "target")
    passes = laid.join(goal, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))
    ).withColumn("_from", F.col("_from") + F.col("repeat") * F.col("source_size")).withColumn(
        "_to", F.least(F.col("_from") + F.col("size"), F.ceil("target"))
    ).where("_from < _to")
    stretches = passes.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words)))).select(
        "source", "block", "doc_id", "repeat",
        (F.greatest(F.col("_from"), F.col("block") * block_words) - F.col("_from")).alias("start"),
        (F.least(F.col("_to"), (F.col("block") + 1) * block_words) - F.col("_from")).alias("stop"),
    )
    taken = slots.withColumnsRenamed({"source": "_source", "block": "_block"}).join(
        stretches, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    )
    return taken.select("slot", "source", "block", "doc_id", "repeat", "start", "stop"), targets


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, from which slot on, next to its source's target."""
    docs = corpus_table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-words")
    mix, targets = mix_sources(sizes)
    taken = mix.groupBy("doc_id").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"), F.min("slot").alias("first_slot"))
    goal = targets.withColumnRenamed("source", "_source")
    return (
        sizes.join(taken, "doc_id", "left").join(F.broadcast(goal), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix of their sources has them: a document appears once for each time that the mix begins it.

    The rows are in the order of the slots where they begin. Documents without words, and those whose source has taken its target before
    their turn, don't appear. Rows that repeat an id come and go together.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-words")
    mix, _ = mix_sources(sizes)
    begun = mix.where("start = 0").groupBy(F.col("doc_id").alias("_begun"), "repeat").agg(F.min("slot").alias("_begins"))
    mixed = docs.join(begun, docs["doc_id"].eqNullSafe(F.col("_begun")))
    return mixed.orderBy("_begins").select(*[docs[c] for c in docs.columns])
