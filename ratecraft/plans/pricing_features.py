"""Model feature sets for the pricing models: raw, actuarial and tree-model features.

Every builder takes the training rows (to fit encoders on) and the rows to
transform, both processed policies, and returns IDpol plus its feature
columns as doubles. Encoders see only the training rows, so a cross-validation
fold or the holdout never leaks into its own features.

* raw (9): ordinal codes of Area, VehBrand, VehGas, Region; VehPower, VehAge,
  DrivAge, BonusMalus, Density passed through.
* actuarial (11): right-closed bands, log density, a diesel flag, the area
  ordinal, two band interactions and smoothed target encodings of Region and
  VehBrand.
* gbm (15): raw numerics, log density, area ordinal, diesel flag, the two
  target encodings and six business features (bonus-malus excess, malus flag,
  young and senior driver flags, young x power, a vehicle value proxy).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import right_closed_band, trimmed_equals
from ratecraft.operators.encoders import cross_fitted_encoding as encode_across_folds
from ratecraft.operators.encoders import fit_ordinal_codes, fit_target_encoding, target_encoding_table
from ratecraft.plans.insurance import (
    BONUS_MALUS_EDGES,
    DRIVER_AGE_EDGES,
    VEHICLE_AGE_CAP,
    VEHICLE_AGE_EDGES,
    VEHICLE_POWER_EDGES,
    policy_targets,
)
from ratecraft.plans.pricing_splits import cv_fold_assignment, split_policies

ORDINAL_COLUMNS = ["Area", "VehBrand", "VehGas", "Region"]
NUMERIC_COLUMNS = ["VehPower", "VehAge", "DrivAge", "BonusMalus", "Density"]
TARGET_ENCODED_COLUMNS = ["Region", "VehBrand"]
TARGET = "pure_premium"

# Area letters in density order, coded 1..6 (A = rural .. F = urban).
AREA_ORDER = ("A", "B", "C", "D", "E", "F")

RAW_FEATURES = ORDINAL_COLUMNS + NUMERIC_COLUMNS
ACTUARIAL_FEATURES = [
    "bm_bin", "pow_group", "age_band", "log_density", "vehage_bin", "is_diesel", "area_ordinal",
    "age_x_power", "bm_x_age", "Region_te", "VehBrand_te",
]
GBM_FEATURES = [
    "VehPower", "VehAge", "DrivAge", "BonusMalus", "log_density", "area_ordinal", "is_diesel",
    "Region_te", "VehBrand_te", "bm_excess", "is_malus", "young_driver", "senior_driver",
    "young_x_power", "vehicle_value_proxy",
]

# Business thresholds of the tree-model features.
BONUS_MALUS_BEST = 50
MALUS_ABOVE = 100
YOUNG_DRIVER_BELOW = 26
SENIOR_DRIVER_ABOVE = 69


def area_ordinal(c: str = "Area") -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("double"))
    for i, letter in enumerate(AREA_ORDER, start=1):
        expr = expr.when(trimmed_equals(c, letter), F.lit(float(i)))
    return expr.otherwise(F.lit(None).cast("double"))


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _carried(rows: DataFrame, keep: Sequence[str], used: Sequence[str]) -> list[str]:
    return [c for c in keep if c not in used]


def raw_features(train: DataFrame, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    codes = fit_ordinal_codes(train, ORDINAL_COLUMNS)
    extra = _carried(rows, keep, ["IDpol", *RAW_FEATURES])
    coded = codes.transform(rows.select("IDpol", *ORDINAL_COLUMNS, *NUMERIC_COLUMNS, *extra))
    return coded.select("IDpol", *[_d(c).alias(c) for c in RAW_FEATURES], *extra)


def actuarial_features(train: DataFrame, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    te = fit_target_encoding(train, TARGET_ENCODED_COLUMNS, TARGET)
    extra = _carried(rows, keep, ["IDpol", *TARGET_ENCODED_COLUMNS, *ACTUARIAL_FEATURES])
    base = rows.select(
        "IDpol", *TARGET_ENCODED_COLUMNS, *extra,
        right_closed_band("BonusMalus", BONUS_MALUS_EDGES).alias("bm_bin"),
        right_closed_band("VehPower", VEHICLE_POWER_EDGES).alias("pow_group"),
        right_closed_band("DrivAge", DRIVER_AGE_EDGES).alias("age_band"),
        F.log1p(_d("Density")).alias("log_density"),
        right_closed_band(F.least(F.col("VehAge"), F.lit(VEHICLE_AGE_CAP)), VEHICLE_AGE_EDGES).alias("vehage_bin"),
        trimmed_equals("VehGas", "Diesel").cast("double").alias("is_diesel"),
        area_ordinal("Area").alias("area_ordinal"),
    )
    base = base.withColumn("age_x_power", F.col("age_band") * F.col("pow_group")).withColumn(
        "bm_x_age", F.col("bm_bin") * F.col("age_band")
    )
    encoded = te.transform(base)
    return encoded.select("IDpol", *[_d(c).alias(c) for c in ACTUARIAL_FEATURES], *extra)


def gbm_features(train: DataFrame, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    te = fit_target_encoding(train, TARGET_ENCODED_COLUMNS, TARGET)
    young = (_d("DrivAge") < YOUNG_DRIVER_BELOW).cast("double")
    extra = _carried(rows, keep, ["IDpol", *TARGET_ENCODED_COLUMNS, *GBM_FEATURES])
    base = rows.select(
        "IDpol", *TARGET_ENCODED_COLUMNS, *extra,
        *[_d(c).alias(c) for c in ("VehPower", "VehAge", "DrivAge", "BonusMalus")],
        F.log1p(_d("Density")).alias("log_density"),
        area_ordinal("Area").alias("area_ordinal"),
        trimmed_equals("VehGas", "Diesel").cast("double").alias("is_diesel"),
        (_d("BonusMalus") - F.lit(float(BONUS_MALUS_BEST))).alias("bm_excess"),
        (_d("BonusMalus") > MALUS_ABOVE).cast("double").alias("is_malus"),
        young.alias("young_driver"),
        (_d("DrivAge") > SENIOR_DRIVER_ABOVE).cast("double").alias("senior_driver"),
        (young * _d("VehPower")).alias("young_x_power"),
        (_d("VehPower") / (_d("VehAge") + F.lit(1.0))).alias("vehicle_value_proxy"),
    )
    return te.transform(base).select("IDpol", *[_d(c).alias(c) for c in GBM_FEATURES], *extra)


FEATURE_SETS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "raw": (raw_features, RAW_FEATURES),
    "actuarial": (actuarial_features, ACTUARIAL_FEATURES),
    "gbm": (gbm_features, GBM_FEATURES),
}


def build_features(
    feature_set: str, train: DataFrame, rows: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Features of ``rows`` for ``feature_set`` with encoders fitted on ``train``; ``keep`` columns ride along."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}; choose one of {sorted(FEATURE_SETS)}")
    builder, names = FEATURE_SETS[feature_set]
    return builder(train, rows, keep), list(names)


def dev_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed dev policies, the default training rows of every encoder."""
    return split_policies(spark, data_dir).where(F.col("split") == "dev")


def raw_pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 9 raw features of every policy, ordinal codes fitted on the dev policies."""
    feats, _ = build_features("raw", dev_training_rows(spark, data_dir), policy_targets(spark, data_dir))
    return feats


def actuarial_pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 engineered actuarial features of every policy, encodings fitted on the dev policies."""
    feats, _ = build_features("actuarial", dev_training_rows(spark, data_dir), policy_targets(spark, data_dir))
    return feats


def gbm_pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 tree-model features of every policy, encodings fitted on the dev policies."""
    feats, _ = build_features("gbm", dev_training_rows(spark, data_dir), policy_targets(spark, data_dir))
    return feats


def pricing_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed target-encoding tables of Region and VehBrand for pure premium on the dev policies."""
    return target_encoding_table(dev_training_rows(spark, data_dir), TARGET_ENCODED_COLUMNS, TARGET).drop("_m")


def cross_fitted_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and VehBrand encoded by pure premium, without the claims of a policy's own fold; holdout policies from all dev policies."""
    folds = cv_fold_assignment(spark, data_dir).select("IDpol", "fold")
    rows = policy_targets(spark, data_dir).select("IDpol", *TARGET_ENCODED_COLUMNS, TARGET).join(folds, "IDpol", "left")
    return encode_across_folds(rows, TARGET_ENCODED_COLUMNS, TARGET).select("IDpol", "fold", *[f"{c}_te" for c in TARGET_ENCODED_COLUMNS])
