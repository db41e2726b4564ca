"""Model scoring, lift, auction and agreement jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import pricing_eval as pe
from ratecraft.plans import pricing_splits as ps
from tests.oracle import assert_same, duck

CASES = [
    (pe.pricing_metric_bundle, pe.PRICING_METRIC_BUNDLE_SQL, ["model"]),
    (pe.auc_gini_by_model, pe.AUC_GINI_BY_MODEL_SQL, ["model"]),
    (pe.calibration_deciles, pe.CALIBRATION_DECILES_SQL, ["model", "bin"]),
    (pe.rank_lift_curve, pe.RANK_LIFT_CURVE_SQL, ["model", "bin"]),
    (pe.loss_concentration, pe.LOSS_CONCENTRATION_SQL, ["model"]),
    (pe.mean_rescale_recalibration, pe.MEAN_RESCALE_RECALIBRATION_SQL, ["model"]),
    (pe.book_value_by_model, pe.BOOK_VALUE_BY_MODEL_SQL, ["model"]),
    (pe.prediction_profile, pe.PREDICTION_PROFILE_SQL, ["model"]),
    (pe.premium_auction, pe.PREMIUM_AUCTION_SQL, ["model_a", "model_b", "side"]),
    (pe.auction_by_risk_decile, pe.AUCTION_BY_RISK_DECILE_SQL, ["model_a", "model_b", "decile", "side"]),
    (pe.auction_matrix, pe.AUCTION_MATRIX_SQL, ["row_model", "col_model"]),
    (pe.double_lift, pe.DOUBLE_LIFT_SQL, ["model_a", "model_b", "bin"]),
    (pe.prediction_agreement, pe.PREDICTION_AGREEMENT_SQL, ["model_a", "model_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key):
    assert_same(job(spark, data_dir), duck(data_dir), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, key)


def test_auction_sides_add_up(spark, data_dir):
    auction = pe.premium_auction(spark, data_dir).groupBy("model_a", "model_b").agg(F.sum("pct_policies").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-12 for r in auction.collect())


def test_fold_metrics_match_sql_over_the_stored_folds(spark, data_dir):
    folds = ps.cv_fold_assignment(spark, data_dir).toPandas()
    con = duck(data_dir)
    con.register("folds_df", folds)
    sql = pe._S + """,
    vf AS (SELECT v.*, f.fold FROM valid v JOIN folds_df f USING (IDpol)),""" + pe._gini_sql("model, fold").replace(
        "FROM valid", "FROM vf") + f""",
    m AS (SELECT model, fold, count(*) AS n,
            sum(w * {pe._TW.format(mu='pred')}) / sum(w) AS tweedie_dev_1_5,
            sum(w * {pe._PO.format(mu='pred')}) / sum(w) AS poisson_dev,
            sqrt(sum(w * (pred - y) * (pred - y)) / sum(w)) AS rmse, sum(w * abs(pred - y)) / sum(w) AS mae
          FROM vf GROUP BY ALL)
    SELECT m.*, gini FROM m JOIN gini USING (model, fold)"""
    got = pe.pricing_fold_metrics(spark, data_dir).where(F.col("fold").isNotNull()).drop("tweedie_dev_1_5_std", "gini_std")
    assert_same(got, con, sql, ["model", "fold"])
    summary = pe.pricing_fold_metrics(spark, data_dir).where(F.col("fold").isNull()).collect()
    per = got.toPandas()
    for row in summary:
        sub = per[per.model == row.model]
        assert row.n == sub.n.sum()
        assert abs(row.tweedie_dev_1_5 - sub.tweedie_dev_1_5.mean()) < 1e-9 * max(1, abs(row.tweedie_dev_1_5))
        assert abs(row.gini_std - sub.gini.std(ddof=0)) < 1e-9


def test_pairs_of_many_models(spark, tmp_path):
    rows = [(p, f"m{i:03}", float(p + i)) for p in (1, 2) for i in range(1, 221)]
    rows += [(1, "m001", 0.5), (1, None, 3.0), (2, "none", float("nan")), (3, "m001", 4.0)]
    spark.createDataFrame(rows, "IDpol long, model string, pred double").write.parquet(f"{tmp_path}/policy_prediction.parquet")
    pairs = pe.model_pairs(spark, str(tmp_path), with_targets=False)
    assert pairs.count() == 2 * 220 * 219
    assert pairs.where("IDpol = 1 and model_a = 'm001' and model_b = 'm002'").select("pred_a", "pred_b").collect() == [(2.0, 3.0)]
    assert pe.model_pairs(spark, str(tmp_path), ordered=False, with_targets=False).count() == 220 * 219
    some = pe.model_pairs(spark, str(tmp_path), models=["m003", "m001"], with_targets=False)
    assert {(r["model_a"], r["model_b"]) for r in some.collect()} == {("m001", "m003"), ("m003", "m001")}
