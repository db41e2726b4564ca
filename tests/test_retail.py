"""Retail panel, calendar covariates and profiles against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import retail as rt
from ratecraft.plans import retail_profiles as rp
from tests.oracle import assert_same, duck

CASES = [
    (rt.oil_daily_filled, rt.OIL_DAILY_FILLED_SQL, ["date"]),
    (rt.dense_panel, rt.DENSE_PANEL_SQL, ["date", "store_nbr", "family"]),
    (rt.retail_raw_frame, rt.RETAIL_RAW_FRAME_SQL, ["id"]),
    (rt.calendar_features, rt.CALENDAR_FEATURES_SQL, ["date"]),
    (rt.store_holiday_flags, rt.STORE_HOLIDAY_FLAGS_SQL, ["date", "store_nbr"]),
    (rt.days_to_nearest_holiday, rt.DAYS_TO_NEAREST_HOLIDAY_SQL, ["date", "store_nbr"]),
    (rt.seasonal_naive_baseline, rt.SEASONAL_NAIVE_BASELINE_SQL, ["date", "store_nbr", "family"]),
    (rt.family_share_of_store_sales, rt.FAMILY_SHARE_OF_STORE_SALES_SQL, ["date", "store_nbr", "family"]),
    (rt.origin_frozen_history, rt.ORIGIN_FROZEN_HISTORY_SQL, ["origin", "store_nbr", "family"]),
    (rt.oil_origin_features, rt.OIL_ORIGIN_FEATURES_SQL, ["origin", "horizon_offset"]),
    (rt.promo_lift, rt.PROMO_LIFT_SQL, ["store_nbr", "family"]),
    (rt.raw_inventory, rt.RAW_INVENTORY_SQL, ["table_name"]),
    (rt.origin_grid, rt.ORIGIN_GRID_SQL, ["role", "origin"]),
    (rp.family_sales_profile, rp.FAMILY_SALES_PROFILE_SQL, ["family"]),
    (rp.top_series_by_sales, rp.TOP_SERIES_BY_SALES_SQL, ["rank"]),
    (rp.panel_fill_audit, rp.PANEL_FILL_AUDIT_SQL, ["date"]),
    (rp.holiday_daily_rollup, rp.HOLIDAY_DAILY_ROLLUP_SQL, ["date"]),
    (rp.monthly_sales_wide, rp.MONTHLY_SALES_WIDE_SQL, ["store_nbr", "month"]),
    (rp.representative_series, rp.REPRESENTATIVE_SERIES_SQL, ["condition"]),
    (rp.sales_series_audit, rp.SALES_SERIES_AUDIT_SQL, ["date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key):
    assert_same(job(spark, data_dir), duck(data_dir), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, key)


def test_panel_laws(spark, data_dir):
    panel = rt.dense_panel(spark, data_dir)
    con = duck(data_dir)
    days, stores, fams, total = con.execute(
        "SELECT max(date) - min(date) + 1, count(DISTINCT store_nbr), count(DISTINCT family), "
        "(SELECT sum(sales) FROM (SELECT DISTINCT * FROM store_sales)) FROM store_sales").fetchone()
    assert panel.count() == days * stores * fams
    got = panel.agg(F.sum("sales")).first()[0]
    assert abs(got - total) < 1e-6 * abs(total)


def test_panel_with_future(spark, data_dir):
    panel = rt.dense_panel(spark, data_dir, include_future=True)
    future = panel.where(F.col("sales").isNull())
    con = duck(data_dir)
    assert future.count() == con.execute("SELECT count(*) FROM store_sales_future").fetchone()[0]


def test_share_law(spark, data_dir):
    shares = rt.family_share_of_store_sales(spark, data_dir).where(F.col("store_total") != 0)
    sums = shares.groupBy("date", "store_nbr").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_every_store_has_every_family(spark):
    sales = spark.createDataFrame([(s, f"family {s * 7 + k}") for s in range(5) for k in range(7)] * 2, "store_nbr long, family string")
    pairs = rt.store_families(sales)
    assert pairs.count() == pairs.distinct().count() == 5 * 35
    assert rt.store_families(sales.limit(0)).count() == 0


def test_the_grid_is_filled_in_without_being_shuffled(spark, small_dir):
    panel = rt.build_dense_panel(spark, small_dir)
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "date" in line]
    assert not wide, "only rows of the sources are dealt out, by store"
