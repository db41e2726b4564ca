"""Wilcoxon signed-rank test per group of paired differences.

Zero differences are dropped; |d| gets average ranks (distributed ranking, so
a group of millions of pairs is not held by one task). The statistic is the
smaller of the positive and negative rank sums. For at most 12 non-zero
differences the two-sided p-value is exact: the share of the 2^m equally
likely sign assignments whose statistic is at most the observed one; the m
ranks of such a group form a bounded array. Larger groups use the normal
approximation with the tie-corrected variance and no continuity correction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.stats import normal_two_sided_p
from ratecraft.operators.ranking import average_ranks

EXACT_LIMIT = 12


def signed_rank_test(df: DataFrame, keys: Sequence[str], d: str, id_cols: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: m (non-zero differences), w_stat and p_value (null when m = 0).

    ``id_cols`` identify a pair inside its group and break ties reproducibly.
    Groups whose differences are all zero appear with m = 0.
    """
    keys = list(keys)
    groups = df.select(*keys).distinct()
    nz = df.where(F.col(d).isNotNull() & (F.col(d) != 0)).select(
        *keys, *id_cols, F.col(d).alias("_d"), F.abs(F.col(d)).alias("_ad")
    )
    ranked = average_ranks(nz, keys, "_ad", name="_r")
    sums = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.when(F.col("_d") > 0, F.col("_r")).otherwise(0.0)).alias("_wp"),
        F.sum(F.when(F.col("_d") < 0, F.col("_r")).otherwise(0.0)).alias("_wn"),
    )
    ties = ranked.groupBy(*keys, "_ad").agg(F.count(F.lit(1)).alias("_t")).groupBy(*keys).agg(
        F.sum(F.pow(F.col("_t"), 3) - F.col("_t")).alias("_tie")
    )
    small = sums.where(F.col("m") <= EXACT_LIMIT).select(*keys)
    exact_ranks = ranked.join(small, on=keys, how="left_semi").groupBy(*keys).agg(
        F.collect_list("_r").alias("_ranks")
    )
    stats = sums.join(ties, on=keys, how="left").join(exact_ranks, on=keys, how="left")
    w = F.least(F.col("_wp"), F.col("_wn"))
    total = F.col("_wp") + F.col("_wn")
    m = F.col("m")

    def subset_sum(mask):
        return F.aggregate(
            F.sequence(F.lit(0), (m - 1).cast("int")),
            F.lit(0.0),
            lambda acc, i: acc + F.when(
                mask.bitwiseAND(F.pow(F.lit(2.0), i).cast("long")) != 0, F.element_at("_ranks", (i + 1).cast("int"))
            ).otherwise(0.0),
        )

    exact_count = F.aggregate(
        F.sequence(F.lit(0).cast("long"), F.pow(F.lit(2.0), m).cast("long") - 1),
        F.lit(0).cast("long"),
        lambda acc, mask: acc + F.when(
            F.least(subset_sum(mask), total - subset_sum(mask)) <= w + F.lit(1e-9), F.lit(1).cast("long")
        ).otherwise(F.lit(0).cast("long")),
    )
    exact_p = F.least(F.lit(1.0), exact_count / F.pow(F.lit(2.0), m))
    mean = m * (m + 1) / F.lit(4.0)
    var = m * (m + 1) * (F.lit(2) * m + 1) / F.lit(24.0) - F.coalesce(F.col("_tie"), F.lit(0.0)) / F.lit(48.0)
    normal_p = F.when(var > 0, normal_two_sided_p((w - mean) / F.sqrt(var))).otherwise(F.lit(1.0))
    p = F.when(m <= EXACT_LIMIT, exact_p).otherwise(normal_p)
    out = stats.select(*keys, "m", w.alias("w_stat"), p.alias("p_value"))
    return groups.join(out, on=keys, how="left").select(
        *keys, F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("m"), "w_stat", "p_value"
    )
