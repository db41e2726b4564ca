"""Centred means against a plain window, and encodings against a fit on the other folds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ratecraft.operators.encoders import cross_fitted_encoding
from ratecraft.plans import pricing_eval, pricing_features


def plain(values, share=25):
    """The mean over each row's window, with rows beyond the ends mirrored."""
    n = len(values)
    w = max(1, n // share)
    ends = np.concatenate([values[::-1], values, values[::-1]])
    return np.array([ends[n + i - w // 2 : n + i - w // 2 + w].mean() for i in range(n)])


def test_rating_factor_trend(spark, small_dir):
    got = pricing_eval.rating_factor_trend(spark, small_dir).toPandas()
    rows = pricing_eval.scored_predictions(spark, small_dir).select("model", "IDpol", "pred", "y").toPandas()
    both = got.merge(rows, on=["model", "IDpol"])
    assert len(both) == len(got) and set(got["factor"]) == {"BonusMalus", "DrivAge", "VehPower", "log_density"}
    for _, group in both.groupby(["model", "factor"]):
        group = group.sort_values(["value", "IDpol"])
        assert np.allclose(group["pred_trend"], plain(group["pred"].to_numpy()), atol=1e-6)
        assert np.allclose(group["actual_trend"], plain(group["y"].to_numpy()), atol=1e-6)


def encoded(train, category):
    """The smoothed encoding of one category, fitted on the rows of ``train``."""
    mine, all_mean, all_var = train.y[train.c == category], train.y.mean(), train.y.var(ddof=0)
    if not len(mine):
        return all_mean
    weight, spread = len(mine) * all_var, mine.var(ddof=0)
    return all_mean if weight + spread == 0 else (weight * mine.mean() + spread * all_mean) / (weight + spread)


def test_encodings_come_from_other_folds(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"id": range(300), "c": rng.choice(list("abcde"), 300), "y": rng.exponential(100, 300), "fold": rng.integers(0, 5, 300).astype(object)})
    rows.loc[rows.index % 6 == 0, "fold"] = None
    rows.loc[0, "c"], rows.loc[1, "c"] = "only in the holdout", "only here"
    frame = spark.createDataFrame(rows.values.tolist(), "id long, c string, y double, fold int")
    got = {r["id"]: r["c_te"] for r in cross_fitted_encoding(frame, ["c"], "y").collect()}
    dev = rows[rows["fold"].notna()]
    for row in rows.itertuples():
        assert np.isclose(got[row.id], encoded(dev if row.fold is None else dev[dev["fold"] != row.fold], row.c)), row
    changed = frame.withColumn("y", F.when(F.col("fold") == 2, F.col("y") * 7).when(F.col("fold").isNull(), 0.0).otherwise(F.col("y")))
    again = {r["id"]: r["c_te"] for r in cross_fitted_encoding(changed, ["c"], "y").collect()}
    assert all(np.isclose(got[i], again[i], rtol=1e-12) == (f == 2) for i, f in zip(rows.id, rows["fold"], strict=True))


def test_policies_of_a_fold_and_category_share_an_encoding(spark, data_dir):
    got = pricing_features.cross_fitted_encoding(spark, data_dir)
    policies = spark.read.parquet(f"{data_dir}/policy.parquet").select("IDpol", "Region", "VehBrand")
    assert got.count() == policies.count() and got.where("Region_te is null or VehBrand_te is null").isEmpty()
    spread = got.join(policies, "IDpol").groupBy("fold", "Region").agg(F.countDistinct("Region_te").alias("k"))
    assert spread.where("k > 1").isEmpty()
