"""Exact ranking, binning and percentiles without funnelling a group through one task.

A window ``row_number() OVER (PARTITION BY model ORDER BY pred)`` sends every
row of a model to a single task; with a handful of models over billions of
policies that is one task per model. The operators here range-partition the
rows on (group, order) instead, so a big group spreads over many partitions,
number the rows inside each partition, and add the row counts of the earlier
partitions from a small per-partition table (at most partitions + groups
rows). The numbered partitions are checkpointed before they are read twice:
Spark may sample other range bounds, or merge partitions differently, each time
it plans a range exchange, and the two reads must agree on who sits where.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import col_of
from ratecraft.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_key(c: str | Column) -> Column:
    return col_of(c)


def row_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its ``by`` group in ``order``.

    ``order`` may hold descending Columns. Give a unique tie-breaker as the last
    order key when the position of tied rows matters. Positions are exact and
    consecutive within each group.
    """
    by = list(by)
    keys = [F.col(b) for b in by] + [_sort_key(o) for o in order]
    if num_partitions:
        keyed = df.repartitionByRange(num_partitions, *keys)
    else:
        keyed = df.repartitionByRange(*keys)
    keyed = (
        keyed.sortWithinPartitions(*keys)
        .withColumn("_rp_mid", F.monotonically_increasing_id())
        .withColumn("_rp_part", F.shiftright(F.col("_rp_mid"), _LOCAL_BITS))
        .withColumn("_rp_idx", F.col("_rp_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    checkpoint_root(df.sparkSession)
    keyed = keyed.checkpoint()
    stats = keyed.groupBy("_rp_part", *by).agg(
        F.min("_rp_idx").alias("_rp_first"), F.count(F.lit(1)).alias("_rp_cnt")
    )
    earlier = Window.partitionBy(*[F.col(b) for b in by]).orderBy("_rp_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_rp_before", F.coalesce(F.sum("_rp_cnt").over(earlier), F.lit(0)))
    same = [F.col("r._rp_part") == F.col("s._rp_part"), *[F.col(f"r.{b}").eqNullSafe(F.col(f"s.{b}")) for b in by]]
    out = keyed.alias("r").join(stats.alias("s"), on=same).select("r.*", "s._rp_first", "s._rp_before")
    out = out.withColumn(name, F.col("_rp_idx") - F.col("_rp_first") + F.col("_rp_before") + F.lit(1))
    return out.drop("_rp_mid", "_rp_part", "_rp_idx", "_rp_first", "_rp_before")


def equal_count_bin(position: str | Column, n: str | Column, bins: int) -> Column:
    """Bin number 1..bins for a 1-based position among n ordered rows.

    Consecutive bins whose sizes differ by at most one, the larger bins first
    (the same split as ``ntile``).
    """
    i, cnt = col_of(position), col_of(n)
    q = F.floor(cnt / F.lit(bins))
    r = cnt - q * F.lit(bins)
    big = r * (q + F.lit(1))
    return F.when(
        i <= big, F.floor((i - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    ).otherwise(r + F.floor((i - big - F.lit(1)) / q) + F.lit(1)).cast("int")


def _value_positions(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct value: how many rows lie before it (``_before``) and up to it (``_last``).

    Rows are counted per value before anything is ordered, so a value that most
    rows share is a single row here.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    keys = [F.col(b) for b in by] + [F.col(value)]
    checkpoint_root(df.sparkSession)
    placed = (
        counts.repartitionByRange(*keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    groups = [F.col(b) for b in by]
    totals = placed.groupBy("_part", *by).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_t").over(earlier), F.lit(0)))
    same = [F.col("r._part") == F.col("s._part"), *[F.col(f"r.{b}").eqNullSafe(F.col(f"s.{b}")) for b in by]]
    inside = Window.partitionBy("_part", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.alias("r").join(totals.alias("s"), on=same).select("r.*", "s._base")
        .withColumn("_last", F.col("_base") + F.sum("_c").over(inside))
        .withColumn("_before", F.col("_last") - F.col("_c"))
        .drop("_part", "_base", "_c")
    )


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics, per group.

    Matches numpy's default (``linear``) method: position h = (n - 1) p, value
    = x[floor h] + (h - floor h)(x[ceil h] - x[floor h]). Null values are
    ignored. Values are counted before they are ordered and only the two order
    statistics around each requested position are fetched, so no group is ever
    held in memory and a value that most rows share costs one row.
    Returns one row per group with ``by`` columns and one column per prob.
    """
    by = list(by)
    names = list(names) if names else [f"p{p}" for p in probs]
    base = df.select(*by, F.col(value).cast("double").alias("_pv")).where(F.col("_pv").isNotNull())
    ranked = _value_positions(base, by, "_pv").checkpoint()
    counts = ranked.groupBy(*by).agg(F.max("_last").alias("_pn"))
    wanted = counts.select(
        *by,
        F.explode(
            F.array(*[
                F.struct(F.lit(k).alias("k"), ((F.col("_pn") - 1) * F.lit(float(p))).alias("h"))
                for k, p in enumerate(probs)
            ])
        ).alias("_w"),
    ).select(
        *by,
        F.col("_w.k").alias("_pk"),
        (F.floor("_w.h") + 1).alias("_lo"),
        (F.ceil("_w.h") + 1).alias("_hi"),
        (F.col("_w.h") - F.floor("_w.h")).alias("_frac"),
    )
    positions = wanted.select(*by, "_pk", "_frac", F.explode(F.array("_lo", "_hi")).alias("_at"), "_lo")
    holds = [F.col("_at") > F.col("_before"), F.col("_at") <= F.col("_last")]
    same = [F.col(f"w.{b}").eqNullSafe(F.col(f"v.{b}")) for b in by]
    joined = (
        ranked.alias("v").join(positions.alias("w"), on=[*same, *holds])
        .groupBy(*[F.col(f"w.{b}").alias(b) for b in by], "_pk", "_frac")
        .agg(F.min("_pv").alias("_vlo"), F.max("_pv").alias("_vhi"))
    )
    joined = joined.withColumn("_val", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    return joined.groupBy(*by).agg(
        *[F.max(F.when(F.col("_pk") == k, F.col("_val"))).alias(nm) for k, nm in enumerate(names)]
    )


def average_ranks(
    df: DataFrame, by: Sequence[str], value: str, name: str = "avg_rank"
) -> DataFrame:
    """Add ``name`` = average rank of ``value`` within each ``by`` group (ties share the mean rank)."""
    by = list(by)
    ties = _value_positions(df, by, value).select(
        *[F.col(b).alias(f"_k_{b}") for b in by], F.col(value).alias("_k_value"),
        ((F.col("_before") + F.col("_last") + 1) / F.lit(2.0)).alias(name),
    )
    same = [F.col(b).eqNullSafe(F.col(f"_k_{b}")) for b in by] + [F.col(value).eqNullSafe(F.col("_k_value"))]
    return df.join(ties, on=same).drop("_k_value", *[f"_k_{b}" for b in by])
