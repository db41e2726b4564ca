"""Pricing targets and portfolio profiles against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import insurance as ins
from tests.oracle import assert_same, duck

CASES = [
    (ins.policy_targets, ins.POLICY_TARGETS_SQL, ["IDpol"]),
    (ins.policy_null_census, ins.POLICY_NULL_CENSUS_SQL, ["column_name"]),
    (ins.feature_target_correlation, ins.FEATURE_TARGET_CORRELATION_SQL, ["factor", "target"]),
    (ins.insurance_data_quality, ins.INSURANCE_DATA_QUALITY_SQL, []),
    (ins.insurance_dataset_summary, ins.INSURANCE_DATASET_SUMMARY_SQL, ["metric"]),
    (ins.claim_rate_by_band, ins.CLAIM_RATE_BY_BAND_SQL, ["factor", "band"]),
    (ins.severity_by_band, ins.SEVERITY_BY_BAND_SQL, ["age_band"]),
    (ins.claim_rate_matrix, ins.CLAIM_RATE_MATRIX_SQL, ["Area"]),
    (ins.pure_premium_band_summary, ins.PURE_PREMIUM_BAND_SUMMARY_SQL, ["bm_band"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key):
    assert_same(job(spark, data_dir), duck(data_dir), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, key)


def test_claim_total_law(spark, data_dir):
    targets = ins.policy_targets(spark, data_dir)
    con = duck(data_dir)
    want = con.execute("SELECT sum(ClaimAmount) FROM claim WHERE IDpol IN (SELECT IDpol FROM policy)").fetchone()[0]
    got = targets.agg(F.sum("ClaimAmount_total")).first()[0]
    assert abs(got - want) <= 1e-6 * abs(want)


def test_targets_are_reused_unless_forced(spark, data_dir):
    first = ins.policy_targets(spark, data_dir).inputFiles()
    again = ins.policy_targets(spark, data_dir).inputFiles()
    assert first == again
    rebuilt = ins.policy_targets(spark, data_dir, force=True).inputFiles()
    assert rebuilt != first
    assert ins.policy_targets(spark, data_dir).inputFiles() == rebuilt
