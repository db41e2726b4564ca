"""Inspecting a fitted pricing model: partial dependence and permutation importance.

Both jobs fit one (model family, feature set) on the dev policies, with
encoders fitted on the same rows, and then only predict. Prediction is a
``pyspark.ml`` transform, so every row is scored on the executors and only the
small per-feature summaries are aggregated.

* Partial dependence sweeps one feature over 30 evenly spaced values between
  its exact 5th and 95th percentiles (over the dev rows). It replaces that
  feature's value in every dev row and averages the predictions. Each row is
  repeated once per grid point with ``explode``, so the work grows linearly
  with the book and the per-point means are combined map-side.
* Permutation importance scores the holdout with the exposure-weighted Tweedie
  deviance, then again with one feature column permuted, and reports the
  increase. The permutation is a seeded bijection built without a global
  sort. Rows are spread over random hash buckets of bounded size; within a
  bucket each row receives the value of the row with the same position under
  a second, independent hash order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.metrics import tweedie_unit, weighted_mean
from ratecraft.operators.models import fit_model
from ratecraft.operators.ranking import exact_percentiles
from ratecraft.plans.pricing_features import build_features
from ratecraft.plans.pricing_splits import split_policies

GRID_POINTS = 30
GRID_LOW, GRID_HIGH = 0.05, 0.95
PERMUTATION_REPEATS = 3
PERMUTATION_SEED = 42
ROWS_PER_BUCKET = 1_000_000
TARGET_COLUMNS = ["Exposure", "pure_premium"]


def _fitted_on_dev(spark: SparkSession, data_dir: str, family: str, feature_set: str, rows_split: str):
    policies = split_policies(spark, data_dir)
    dev = policies.where(F.col("split") == "dev")
    rows = policies.where(F.col("split") == rows_split)
    train, names = build_features(feature_set, dev, dev, keep=TARGET_COLUMNS)
    scored_rows, _ = build_features(feature_set, dev, rows, keep=TARGET_COLUMNS)
    return fit_model(family, train, names), train, scored_rows, names


def _long_features(rows: DataFrame, names: list[str]) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return rows.selectExpr(f"stack({len(names)}, {stack}) as (feature, value)")


def partial_dependence(
    spark: SparkSession, data_dir: str, family: str = "glm_tweedie", feature_set: str = "actuarial",
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Mean prediction over the dev policies as each feature sweeps its 5th-95th percentile grid."""
    fitted, train, _, names = _fitted_on_dev(spark, data_dir, family, feature_set, "dev")
    train = train.select("IDpol", *names).persist()
    bounds = exact_percentiles(_long_features(train, names), ["feature"], "value", [GRID_LOW, GRID_HIGH], ["lo", "hi"])
    limits = {r["feature"]: (r["lo"], r["hi"]) for r in bounds.collect()}
    steps = max(grid_points - 1, 1)
    parts = []
    for name in names:
        lo, hi = limits.get(name, (None, None))
        if lo is None:
            continue
        grid = F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(lo + (hi - lo) * i / steps).alias("v")) for i in range(grid_points)
        ])
        swept = train.withColumn("_g", F.explode(grid)).withColumn(name, F.col("_g.v"))
        preds = fitted.predict(swept)
        parts.append(preds.groupBy(F.col("_g.i").alias("grid_index"), F.col("_g.v").alias("grid_value")).agg(
            F.avg("pred").alias("mean_pred"), F.count(F.lit(1)).alias("n_rows")
        ).select(F.lit(name).alias("feature"), "grid_index", "grid_value", "mean_pred", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(family).alias("model"), F.lit(feature_set).alias("feature_set"), "feature",
        F.col("grid_index").cast("int").alias("grid_index"), "grid_value", "mean_pred",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def permute_column(df: DataFrame, id_col: str, column: str, seed: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``df`` with ``column`` permuted among rows by a seeded bijection, without a global sort.

    Each row gets a bucket from a hash of its id; inside a bucket it is paired
    with the row at the same position of a second hash order. Both orders
    cover the same rows, so every value is used exactly once.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(buckets)))
    by_bucket = Window.partitionBy("_b")
    keyed = keyed.withColumn(
        "_pos", F.row_number().over(by_bucket.orderBy(F.xxhash64(F.col(id_col), F.lit(seed + 1)), id_col))
    ).withColumn(
        "_src", F.row_number().over(by_bucket.orderBy(F.xxhash64(F.col(id_col), F.lit(seed + 2)), id_col))
    )
    values = keyed.select("_b", F.col("_src").alias("_pos"), F.col(column).alias("_permuted"))
    out = keyed.drop(column).join(values, on=["_b", "_pos"]).withColumnRenamed("_permuted", column)
    return out.select(*df.columns)


def permutation_importance(
    spark: SparkSession, data_dir: str, family: str = "glm_tweedie", feature_set: str = "actuarial",
    repeats: int = PERMUTATION_REPEATS, seed: int = PERMUTATION_SEED,
) -> DataFrame:
    """Increase in holdout Tweedie deviance when each feature is permuted, ranked from most important."""
    fitted, _, holdout, names = _fitted_on_dev(spark, data_dir, family, feature_set, "holdout")
    holdout = holdout.select("IDpol", *names, *TARGET_COLUMNS).persist()

    def deviance(rows: DataFrame) -> DataFrame:
        scored = fitted.predict(rows)
        return scored.agg(weighted_mean(tweedie_unit("pure_premium", "pred"), "Exposure").alias("deviance"))

    base = deviance(holdout).first()["deviance"]
    runs = []
    for k, name in enumerate(names):
        for r in range(repeats):
            shuffled = permute_column(holdout, "IDpol", name, seed + 1000 * k + 10 * r)
            runs.append(deviance(shuffled).select(F.lit(name).alias("feature"), F.lit(r).alias("repeat"), "deviance"))
    long = runs[0]
    for p in runs[1:]:
        long = long.unionByName(p)
    per_feature = long.groupBy("feature").agg(
        F.avg("deviance").alias("permuted_deviance"), F.stddev_pop("deviance").alias("std_deviance"),
        F.count(F.lit(1)).alias("repeats"),
    )
    scored = per_feature.withColumn("base_deviance", F.lit(base)).withColumn(
        "importance", F.col("permuted_deviance") - F.col("base_deviance")
    )
    # one row per feature, so this ordering window is tiny by construction
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature"))
    return scored.select(
        F.lit(family).alias("model"), F.lit(feature_set).alias("feature_set"), "feature", "base_deviance",
        "permuted_deviance", "std_deviance", "importance", F.col("repeats").cast("int").alias("repeats"),
        rank.cast("int").alias("rank"),
    )
