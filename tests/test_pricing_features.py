"""Feature sets of the pricing models against DuckDB over the raw tables plus the stored split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import insurance, pricing_features, pricing_splits
from tests.oracle import assert_same, duck

_DEV = """targets AS ({targets}),
dev AS (SELECT t.* FROM targets t JOIN split s USING (IDpol) WHERE s.split = 'dev')"""


@pytest.fixture(scope="module")
def con(spark, data_dir):
    c = duck(data_dir)
    split = pricing_splits.holdout_split(spark, data_dir).select("IDpol", "split").toPandas()
    c.register("split", split)
    return c


def _with(sql: str) -> str:
    return "WITH " + _DEV.format(targets=insurance.POLICY_TARGETS_SQL) + ", " + sql


RAW_SQL = _with("""
codes AS (
  SELECT 'Area' AS col, v, dense_rank() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT Area AS v FROM dev)
  UNION ALL SELECT 'VehBrand', v, dense_rank() OVER (ORDER BY v) - 1 FROM (SELECT DISTINCT VehBrand AS v FROM dev)
  UNION ALL SELECT 'VehGas', v, dense_rank() OVER (ORDER BY v) - 1 FROM (SELECT DISTINCT VehGas AS v FROM dev)
  UNION ALL SELECT 'Region', v, dense_rank() OVER (ORDER BY v) - 1 FROM (SELECT DISTINCT Region AS v FROM dev))
SELECT t.IDpol,
  coalesce((SELECT code FROM codes WHERE col = 'Area' AND v = t.Area), -1)::DOUBLE AS Area,
  coalesce((SELECT code FROM codes WHERE col = 'VehBrand' AND v = t.VehBrand), -1)::DOUBLE AS VehBrand,
  coalesce((SELECT code FROM codes WHERE col = 'VehGas' AND v = t.VehGas), -1)::DOUBLE AS VehGas,
  coalesce((SELECT code FROM codes WHERE col = 'Region' AND v = t.Region), -1)::DOUBLE AS Region,
  VehPower::DOUBLE AS VehPower, VehAge::DOUBLE AS VehAge, DrivAge::DOUBLE AS DrivAge,
  BonusMalus::DOUBLE AS BonusMalus, Density::DOUBLE AS Density
FROM targets t""")

TE_SQL = _with("""
long AS (SELECT 'Region' AS "column", Region AS category, pure_premium AS y FROM dev
         UNION ALL SELECT 'VehBrand', VehBrand, pure_premium FROM dev),
g AS (SELECT "column", avg(y) AS m, var_pop(y) AS s2 FROM long GROUP BY 1),
c AS (SELECT "column", category, count(*) AS n, avg(y) AS category_mean, var_pop(y) AS s2c FROM long GROUP BY 1, 2)
SELECT c."column", category, n, category_mean,
  CASE WHEN n * s2 + s2c = 0 THEN m ELSE (n * s2 / (n * s2 + s2c)) * category_mean + (1 - n * s2 / (n * s2 + s2c)) * m END
    AS encoding
FROM c JOIN g USING ("column")""")


def test_raw_features_match_sql(spark, data_dir, con):
    got = pricing_features.raw_pricing_features(spark, data_dir)
    assert got.columns == ["IDpol", *pricing_features.RAW_FEATURES]
    assert_same(got, con, RAW_SQL, ["IDpol"])


def test_target_encoding_matches_sql(spark, data_dir, con):
    got = pricing_features.pricing_target_encoding(spark, data_dir)
    assert_same(got, con, TE_SQL, ["column", "category"], rel=1e-9)


def test_actuarial_features(spark, data_dir, con):
    got = pricing_features.actuarial_pricing_features(spark, data_dir)
    assert got.columns == ["IDpol", *pricing_features.ACTUARIAL_FEATURES]
    te = {(r["column"], r["category"]): r["encoding"] for r in con.execute(TE_SQL).df().to_dict("records")}
    means = con.execute(_with("""SELECT avg(pure_premium) AS m FROM dev""")).fetchone()[0]
    raw = con.execute(_with("SELECT * FROM targets")).df().set_index("IDpol")
    rows = got.toPandas().set_index("IDpol")
    assert len(rows) == len(raw)

    def band(v, edges):
        return float(next((i for i, e in enumerate(edges) if v <= e), len(edges)))

    for pid, r in rows.sample(n=min(500, len(rows)), random_state=0).iterrows():
        src = raw.loc[pid]
        assert r["bm_bin"] == band(src["BonusMalus"], (60, 80, 100, 150))
        assert r["pow_group"] == band(src["VehPower"], (6, 9, 12))
        assert r["age_band"] == band(src["DrivAge"], (25, 35, 45, 55, 65))
        assert r["vehage_bin"] == band(min(src["VehAge"], 20), (1, 5, 10, 15))
        assert r["is_diesel"] == float(src["VehGas"].strip() == "Diesel")
        assert r["age_x_power"] == r["age_band"] * r["pow_group"]
        assert r["bm_x_age"] == r["bm_bin"] * r["age_band"]
        assert r["Region_te"] == pytest.approx(te.get(("Region", src["Region"]), means), rel=1e-9)
        assert r["VehBrand_te"] == pytest.approx(te.get(("VehBrand", src["VehBrand"]), means), rel=1e-9)


def test_unseen_categories_fall_back(spark):
    # made-up policies: training sees regions R1 and R2 only
    cols = ["IDpol", "Area", "VehBrand", "VehGas", "Region", "VehPower", "VehAge", "DrivAge", "BonusMalus",
            "Density", "pure_premium"]
    train = spark.createDataFrame(
        [(1, "A", "B1", "Diesel", "R1", 5, 1, 30, 50, 100, 0.0),
         (2, "B", "B1", " Diesel", "R1", 6, 2, 40, 60, 200, 10.0),
         (3, "C", "B2", "Regular", "R2", 7, 3, 50, 70, 300, 20.0)], cols)
    rows = train.union(spark.createDataFrame(
        [(4, "Z", "B9", "Electric", "R9", 8, 4, 20, 200, 50, 0.0)], cols))
    raw, _ = pricing_features.build_features("raw", train, rows)
    got = {r["IDpol"]: r for r in raw.collect()}
    assert got[4]["Area"] == -1.0 and got[4]["Region"] == -1.0 and got[4]["VehGas"] == -1.0
    assert got[1]["VehGas"] != got[2]["VehGas"]
    gbm, names = pricing_features.build_features("gbm", train, rows)
    g = {r["IDpol"]: r for r in gbm.collect()}
    assert len(names) == 15
    assert g[4]["Region_te"] == pytest.approx(10.0)
    assert g[4]["area_ordinal"] is None
    assert g[4]["young_driver"] == 1.0 and g[4]["young_x_power"] == 8.0 and g[4]["is_malus"] == 1.0
    assert g[2]["is_diesel"] == 1.0
    assert g[1]["vehicle_value_proxy"] == pytest.approx(2.5)
    assert gbm.where(F.col("IDpol") == 3).count() == 1
