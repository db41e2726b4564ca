"""Persisted dev/holdout assignment, cross-validation folds and small-sample draws of policies.

The assignment tables are written once below the shared work folder and
re-read by every later job, so all models see exactly the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.splits import stratified_folds, stratified_holdout, stratified_sample
from ratecraft.plans.insurance import policy_targets
from ratecraft.session import work_path
from ratecraft.sources.tables import cached_table, latest_build

SPLIT_SEED = 42
HOLDOUT_SHARE = 0.2
N_FOLDS = 5


def holdout_split(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Each policy once in 'dev' or 'holdout' (20 %), stratified by claim_flag; stored and reused."""

    def build() -> DataFrame:
        base = policy_targets(spark, data_dir).select("IDpol", "claim_flag")
        return stratified_holdout(base, "IDpol", "claim_flag", HOLDOUT_SHARE, SPLIT_SEED).select(
            "IDpol", "claim_flag", "split"
        )

    return cached_table(spark, work_path(spark, "holdout_split", data_dir), build, force=force)


def cv_fold_assignment(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Five stratified folds over the dev policies; stored next to the holdout assignment."""

    def build() -> DataFrame:
        dev = holdout_split(spark, data_dir).where(F.col("split") == "dev").select("IDpol", "claim_flag")
        return stratified_folds(dev, "IDpol", "claim_flag", N_FOLDS, SPLIT_SEED).select("IDpol", "claim_flag", "fold")

    return cached_table(spark, work_path(spark, "cv_fold_assignment", data_dir), build, force=force)


def stratified_policy_sample(
    spark: SparkSession, data_dir: str, n_max: int = 10_000, seed: int = SPLIT_SEED
) -> DataFrame:
    """A seeded subsample of at most n_max policies keeping the claim / no-claim proportions."""
    base = policy_targets(spark, data_dir).select("IDpol", "claim_flag")
    return stratified_sample(base, "IDpol", "claim_flag", n_max, seed).select("IDpol", "claim_flag")


def _with_assignment(spark: SparkSession, data_dir: str, assignment: DataFrame, kind: str, column: str) -> DataFrame:
    """The processed policies that have an assignment, stored with it for as long as neither table is built anew."""
    policies = policy_targets(spark, data_dir)
    builds = [latest_build(spark, work_path(spark, k, data_dir)).rsplit("/", 1)[1] for k in ("policy_targets", kind)]
    return cached_table(
        spark, work_path(spark, "assigned_policies", data_dir, column, *builds),
        lambda: policies.join(assignment.select("IDpol", column), on="IDpol", how="inner"))


def dev_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed policies of the dev split with their fold."""
    return _with_assignment(spark, data_dir, cv_fold_assignment(spark, data_dir), "cv_fold_assignment", "fold")


def split_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed policies with their split ('dev' / 'holdout')."""
    return _with_assignment(spark, data_dir, holdout_split(spark, data_dir), "holdout_split", "split")
