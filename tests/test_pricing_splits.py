"""Dev/holdout split, folds and small samples: exact sizes, repeatability, disjointness."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratecraft.operators.splits import stratified_holdout
from ratecraft.plans import pricing_splits as ps
from ratecraft.plans.insurance import policy_targets


def test_holdout_sizes(spark, data_dir):
    split = ps.holdout_split(spark, data_dir)
    n = split.count()
    assert split.select("IDpol").distinct().count() == n == policy_targets(spark, data_dir).count()
    h = split.where(F.col("split") == "holdout").count()
    assert h == math.ceil(0.2 * n)
    for r in split.groupBy("claim_flag").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "holdout").alias("h")).collect():
        assert abs(r.h - 0.2 * r.n) <= 1


def test_holdout_ignores_row_order(spark, data_dir):
    base = policy_targets(spark, data_dir).select("IDpol", "claim_flag")
    a = stratified_holdout(base, "IDpol", "claim_flag", 0.2, 42)
    b = stratified_holdout(base.repartition(7).orderBy(F.rand(3)), "IDpol", "claim_flag", 0.2, 42)
    assert a.exceptAll(b).count() == 0


def test_folds(spark, data_dir):
    folds = ps.cv_fold_assignment(spark, data_dir)
    dev = ps.holdout_split(spark, data_dir).where(F.col("split") == "dev")
    assert folds.count() == dev.count() == folds.select("IDpol").distinct().count()
    assert folds.join(dev, "IDpol", "left_anti").count() == 0
    sizes = folds.groupBy("claim_flag", "fold").count().collect()
    for flag in {r.claim_flag for r in sizes}:
        counts = [r["count"] for r in sizes if r.claim_flag == flag]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_sample(spark, data_dir):
    sample = ps.stratified_policy_sample(spark, data_dir, n_max=1000)
    assert sample.count() == 1000 == sample.select("IDpol").distinct().count()
    again = ps.stratified_policy_sample(spark, data_dir, n_max=1000)
    assert sample.exceptAll(again).count() == 0
    everything = ps.stratified_policy_sample(spark, data_dir, n_max=10**9)
    assert everything.count() == policy_targets(spark, data_dir).count()
    n = policy_targets(spark, data_dir).count()
    pos = policy_targets(spark, data_dir).where("claim_flag = 1").count()
    got_pos = sample.where("claim_flag = 1").count()
    assert abs(got_pos - max(1, round(1000 * pos / n))) <= 1
