"""Running totals over groups too large for one task.

Rows carry an order key of 64 mixed bits. Its top bits name a bucket, so the
bucket depends on the row alone and every scan agrees on it. Totals per bucket
give each bucket's starting point; a window then adds up inside the buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def running_before(
    df: DataFrame, by: Sequence[str], order: str, value: Column, name: str,
    ties: Sequence[str] = (), bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    ``order`` is a non-null long column of hashed bits; rows go by its top
    ``bucket_bits`` bits, then by the whole key, then by ``ties``. Null group
    keys form a group of their own. Rows equal in all of these are
    interchangeable. The table of starting points has at most ``2 **
    bucket_bits`` rows for each group.
    """
    keyed = df.withColumn("_bucket", F.shiftrightunsigned(F.col(order), 64 - bucket_bits)).withColumn("_value", value)
    groups = [F.col(b) for b in by]
    totals = keyed.groupBy(*by, "_bucket").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(b).alias(f"_start_{b}") for b in by], F.col("_bucket").alias("_start_bucket"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"),
    )
    inside = (
        Window.partitionBy(*groups, "_bucket").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    same = [F.col("_bucket") == F.col("_start_bucket")] + [F.col(b).eqNullSafe(F.col(f"_start_{b}")) for b in by]
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(starts, on=same)
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_bucket", "_value", "_inside", "_start", "_start_bucket", *[f"_start_{b}" for b in by])
    )
