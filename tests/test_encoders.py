"""Encoders leave the rows where they are, however frequent a category is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.encoders import fit_ordinal_codes, fit_target_encoding


@pytest.mark.parametrize("fit", [
    lambda df: fit_ordinal_codes(df, ["kind"]),
    lambda df: fit_target_encoding(df, ["kind"], "y"),
])
def test_rows_of_one_category_are_not_gathered(spark, fit):
    rows = spark.range(0, 4000, 1, 4).select("id", F.concat(F.lit("k"), F.col("id") % 1).alias("kind"), (F.col("id") % 7).alias("y"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands for rows and categories whose sizes Spark can't tell to be small.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = fit(rows).transform(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [r["count"] for r in sizes] == [1000] * 4
