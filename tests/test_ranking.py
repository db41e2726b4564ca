"""Positions, average ranks and percentiles stay exact when the rows span many partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecraft.operators.ranking import average_ranks, exact_percentiles, row_positions


@pytest.fixture(scope="module")
def wide(spark):
    """60,000 rows over 24 partitions: few groups (one null), many tied values, and a column that is no sort key."""
    return (
        spark.range(0, 60_000, 1, 24)
        .withColumn("g", F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "b"))
        .withColumn("v", F.when(F.col("id") % 3 > 0, 0.0).otherwise((F.xxhash64("id") % 5000).cast("double")))
        .withColumn("extra", F.sha2(F.col("id").cast("string"), 256))
    )


def test_positions_are_exactly_one_to_n_in_order(spark, wide):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        got = row_positions(wide, ["g"], [F.col("v").desc(), "id"], name="n", num_partitions=17).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(got) == 60_000
    for _, part in got.groupby("g", dropna=False):
        ordered = part.sort_values(["v", "id"], ascending=[False, True])
        assert ordered["n"].tolist() == list(range(1, len(part) + 1))


def test_average_ranks_match_pandas(wide):
    got = average_ranks(wide.where("g is not null"), ["g"], "v", name="r").toPandas()
    expected = got.groupby("g")["v"].rank(method="average")
    assert np.allclose(got["r"], expected)


def test_percentiles_match_numpy(wide):
    got = exact_percentiles(wide, ["g"], "v", [0.0, 0.5, 0.77, 0.999, 1.0]).toPandas()
    rows = wide.select("g", "v").toPandas()
    for _, row in got.iterrows():
        part = rows[rows["g"].isna()] if pd.isna(row["g"]) else rows[rows["g"] == row["g"]]
        for p in (0.0, 0.5, 0.77, 0.999, 1.0):
            assert row[f"p{p}"] == pytest.approx(np.percentile(part["v"], 100 * p))
