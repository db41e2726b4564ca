"""Seeded, order-independent stratified splits, folds and samples.

Every row gets a pseudo-random key from a hash of (seed, row id), so the
assignment depends only on the data values, never on file order or
partitioning. Rows are ranked by that key inside each stratum with the
distributed ranking operator: a stratum holding most of the rows is spread
over many tasks instead of landing in one window partition. The per-stratum
quotas are computed on the tiny stratum-count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import seeded_uniform_key
from ratecraft.operators.ranking import row_positions


def _stratum_counts(df: DataFrame, stratum: str) -> DataFrame:
    return df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n_s"))


def stratified_holdout(df: DataFrame, id_col: str, stratum: str, share: float, seed: int) -> DataFrame:
    """Add ``split`` = 'holdout' / 'dev'.

    The holdout holds ceil(share x n) rows; each stratum gives floor(share x
    n_s) rows plus at most one more, the extra rows going to the strata with
    the largest fractional quotas (ties by stratum value), so every stratum is
    within one row of its proportional share.
    """
    counts = _stratum_counts(df, stratum)
    total = Window.partitionBy()
    by_fraction = Window.partitionBy().orderBy(F.col("_frac").desc(), F.col(stratum))
    quotas = (
        counts.withColumn("_exact", F.col("_n_s") * F.lit(share))
        .withColumn("_base", F.floor("_exact"))
        .withColumn("_frac", F.col("_exact") - F.col("_base"))
        .withColumn("_target", F.ceil(F.sum("_exact").over(total) - F.lit(1e-9)))
        .withColumn("_short", F.col("_target") - F.sum("_base").over(total))
        .withColumn("_order", F.row_number().over(by_fraction))
        .withColumn("_take", F.col("_base") + (F.col("_order") <= F.col("_short")).cast("long"))
        .select(stratum, "_take")
    )
    keyed = df.withColumn("_key", seeded_uniform_key(seed, id_col))
    ranked = row_positions(keyed, [stratum], ["_key", id_col], name="_pos")
    out = ranked.join(F.broadcast(quotas), on=stratum, how="inner")
    return out.withColumn(
        "split", F.when(F.col("_pos") <= F.col("_take"), F.lit("holdout")).otherwise(F.lit("dev"))
    ).drop("_key", "_pos", "_take")


def stratified_folds(df: DataFrame, id_col: str, stratum: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` in 0..k-1; fold sizes inside each stratum differ by at most one."""
    keyed = df.withColumn("_key", seeded_uniform_key(seed, F.lit("fold"), id_col))
    ranked = row_positions(keyed, [stratum], ["_key", id_col], name="_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % F.lit(k)).cast("int")).drop("_key", "_pos")


def shuffled_folds(df: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` in 0..k-1 from a seeded shuffle of all rows (no strata)."""
    keyed = df.withColumn("_key", seeded_uniform_key(seed, F.lit("shuffle"), id_col))
    ranked = row_positions(keyed, [], ["_key", id_col], name="_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % F.lit(k)).cast("int")).drop("_key", "_pos")


def stratified_sample(df: DataFrame, id_col: str, stratum: str, n_max: int, seed: int) -> DataFrame:
    """At most ``n_max`` rows keeping stratum proportions.

    All rows when n <= n_max. Otherwise stratum s takes max(1, round(n_max x
    n_s / n)) rows (never more than it has); if the quotas add up to more than
    n_max, the excess is taken off the largest strata.
    """
    counts = _stratum_counts(df, stratum)
    total = Window.partitionBy()
    quotas = counts.withColumn("_n", F.sum("_n_s").over(total)).withColumn(
        "_want",
        F.when(F.col("_n") <= F.lit(n_max), F.col("_n_s")).otherwise(
            F.least(F.col("_n_s"), F.greatest(F.lit(1), F.bround(F.lit(float(n_max)) * F.col("_n_s") / F.col("_n"), 0)))
        ).cast("long"),
    )
    by_size = Window.partitionBy().orderBy(F.col("_n_s").desc(), F.col(stratum))
    quotas = (
        quotas.withColumn("_excess", F.greatest(F.sum("_want").over(total) - F.lit(n_max), F.lit(0)))
        .withColumn("_order", F.row_number().over(by_size))
        .withColumn("_strata", F.count(F.lit(1)).over(total))
        .withColumn(
            "_cut",
            F.floor(F.col("_excess") / F.col("_strata"))
            + (F.col("_order") <= F.col("_excess") % F.col("_strata")).cast("long"),
        )
        .withColumn("_take", F.col("_want") - F.col("_cut"))
        .select(stratum, "_take")
    )
    keyed = df.withColumn("_key", seeded_uniform_key(seed, F.lit("sample"), id_col))
    ranked = row_positions(keyed, [stratum], ["_key", id_col], name="_pos")
    out = ranked.join(F.broadcast(quotas), on=stratum).where(F.col("_pos") <= F.col("_take"))
    return out.drop("_key", "_pos", "_take")
