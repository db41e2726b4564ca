"""Forecast scoring and inventory-cost jobs against their reference SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.plans import forecast_eval as fe
from tests.oracle import assert_same, duck

CASES = [
    (fe.forecast_artifact_validation, fe.FORECAST_ARTIFACT_VALIDATION_SQL, ["feature_set"]),
    (fe.forecast_regime_metrics, fe.FORECAST_REGIME_METRICS_SQL, ["feature_set", "regime"]),
    (fe.timeseries_metric_bundle, fe.TIMESERIES_METRIC_BUNDLE_SQL, ["feature_set"]),
    (fe.series_regime_mae, fe.SERIES_REGIME_MAE_SQL, ["feature_set", "origin", "store_nbr", "family"]),
    (fe.mase_by_origin_series, fe.MASE_BY_ORIGIN_SERIES_SQL, ["feature_set", "origin", "store_nbr", "family"]),
    (fe.quantile_calibration, fe.QUANTILE_CALIBRATION_SQL, ["feature_set", "regime", "level"]),
    (fe.newsvendor_costs, fe.NEWSVENDOR_COSTS_SQL, ["feature_set", "origin", "store_nbr", "family", "horizon_offset"]),
    (fe.newsvendor_cost_summary, fe.NEWSVENDOR_COST_SUMMARY_SQL, ["feature_set", "regime"]),
    (fe.cost_ratio_sensitivity, fe.COST_RATIO_SENSITIVITY_SQL, ["scenario", "feature_set", "regime"]),
    (fe.cost_by_family_and_date, fe.COST_BY_FAMILY_AND_DATE_SQL, ["feature_set", "kind", "family", "date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key):
    assert_same(job(spark, data_dir), duck(data_dir), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, key)


def test_cost_summary_law(spark, data_dir):
    s = fe.newsvendor_cost_summary(spark, data_dir).toPandas()
    for fs, g in s.groupby("feature_set"):
        total = g[g.regime == "total"].total_cost.iloc[0]
        assert abs(g[g.regime != "total"].total_cost.sum() - total) < 1e-6 * max(1, abs(total))


def test_feature_set_wilcoxon(spark, data_dir):
    mae = fe.series_regime_mae(spark, data_dir).toPandas()
    got = fe.feature_set_wilcoxon(spark, data_dir).collect()
    assert got
    for r in got:
        a = mae[mae.feature_set == r.feature_set_a].set_index(["origin", "store_nbr", "family"]).mae
        b = mae[mae.feature_set == r.feature_set_b].set_index(["origin", "store_nbr", "family"]).mae
        d = (a - b).dropna().to_numpy()
        assert r.n_pairs == len(d)
        assert abs(r.median_diff - np.median(d)) < 1e-9
        assert abs(r.a_better_share - np.mean(d < 0)) < 1e-12
        nz = d[d != 0]
        m = len(nz)
        assert r.m == m
        absd = np.abs(nz)
        order = np.argsort(absd, kind="stable")
        ranks = np.empty(m)
        sorted_vals = absd[order]
        i = 0
        while i < m:
            j = i
            while j + 1 < m and sorted_vals[j + 1] == sorted_vals[i]:
                j += 1
            ranks[order[i:j + 1]] = (i + j) / 2 + 1
            i = j + 1
        w = min(ranks[nz > 0].sum(), ranks[nz < 0].sum())
        assert abs(r.w_stat - w) < 1e-6
        if m > 12:
            _, t = np.unique(absd, return_counts=True)
            var = m * (m + 1) * (2 * m + 1) / 24 - (t**3 - t).sum() / 48
            p = math.erfc(abs(w - m * (m + 1) / 4) / math.sqrt(var) / math.sqrt(2))
            assert abs(r.p_value - min(1.0, p)) < 1e-6


def test_actual_sales_are_joined_without_looking_up_the_forecasts_first(spark, small_dir):
    plan = fe.scored_forecasts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan and plan.count("demand_forecast.parquet") == 1
