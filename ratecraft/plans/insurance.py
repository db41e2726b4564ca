"""Pricing targets and portfolio profiles built from the policy and claim tables.

``build_policy_targets`` is the root of every pricing job: claim payments are
summed per policy (a map-side partial aggregation, so a policy with many
payment rows never meets the others in one task) and left-joined to the
policies; the processed table is written once below the shared work folder
and re-read by later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import (
    capped_claims,
    clipped_exposure,
    right_closed_band,
)
from ratecraft.operators.ranking import average_ranks, exact_percentiles
from ratecraft.session import work_path
from ratecraft.sources.tables import Tables, cached_table

# Band edges of the rating factors (right-closed, open ends).
DRIVER_AGE_EDGES = (25, 35, 45, 55, 65)
BONUS_MALUS_EDGES = (60, 80, 100, 150)
VEHICLE_POWER_EDGES = (6, 9, 12)
VEHICLE_AGE_EDGES = (1, 5, 10, 15)  # applied to min(VehAge, 20)
VEHICLE_AGE_CAP = 20

POLICY_COLUMNS = [
    "IDpol", "ClaimNb", "Exposure", "Area", "VehPower", "VehAge", "DrivAge",
    "BonusMalus", "VehBrand", "VehGas", "Density", "Region",
]


def build_policy_targets(policy: DataFrame, claim: DataFrame) -> DataFrame:
    """Per-policy pricing targets.

    ClaimAmount_total sums every claim row of the policy (orphan claims fall
    away in the left join); ClaimNb is capped at 4 and Exposure clipped to
    [1e-6, 1]; severity is the mean cost per claim where both count and cost
    are positive; pure_premium is the annualised cost.
    """
    totals = claim.groupBy("IDpol").agg(F.sum("ClaimAmount").alias("ClaimAmount_total"))
    joined = policy.join(totals, on="IDpol", how="left")
    nb = capped_claims("ClaimNb").cast("int")
    exposure = clipped_exposure("Exposure")
    amount = F.coalesce(F.col("ClaimAmount_total"), F.lit(0.0))
    out = joined.select(
        *[c for c in POLICY_COLUMNS if c not in ("ClaimNb", "Exposure")],
        nb.alias("ClaimNb"),
        exposure.alias("Exposure"),
        amount.alias("ClaimAmount_total"),
    )
    out = out.select(
        "IDpol", "ClaimNb", "Exposure", "Area", "VehPower", "VehAge", "DrivAge", "BonusMalus",
        "VehBrand", "VehGas", "Density", "Region", "ClaimAmount_total",
        (F.col("ClaimNb") > 0).cast("int").alias("claim_flag"),
        F.col("ClaimNb").alias("claim_freq"),
        F.when((F.col("ClaimNb") > 0) & (F.col("ClaimAmount_total") > 0),
               F.col("ClaimAmount_total") / F.col("ClaimNb")).alias("severity"),
        (F.col("ClaimAmount_total") / F.col("Exposure")).alias("pure_premium"),
    )
    return out


def policy_targets(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The processed policy table, read from the work folder or built and written there once."""
    t = Tables(spark, data_dir)
    return cached_table(
        spark,
        work_path(spark, "policy_targets", data_dir),
        lambda: build_policy_targets(t.policy, t.claim),
        force=force,
    )


def policy_null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per column of the processed table, only columns that have any."""
    targets = policy_targets(spark, data_dir)
    doubles = {f.name for f in targets.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = []
    for c in targets.columns:
        missing = F.col(c).isNull()
        if c in doubles:
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(c))
    wide = targets.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    stack = ", ".join(f"'{c}', `{c}`" for c in targets.columns)
    long = wide.selectExpr("_rows", f"stack({len(targets.columns)}, {stack}) as (column_name, n_missing)")
    return long.where(F.col("n_missing") > 0).select(
        "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.col("n_missing") / F.col("_rows")).alias("share"),
    )


CORRELATION_FACTORS = ("VehPower", "VehAge", "DrivAge", "BonusMalus", "Density", "Exposure")
CORRELATION_TARGETS = ("pure_premium", "claim_freq")


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of each numeric rating factor with each target.

    All eight variables are unpivoted into one long table and average-ranked in
    a single distributed ranking pass; factor and target ranks meet again by a
    join on IDpol.
    """
    targets = policy_targets(spark, data_dir)
    variables = list(CORRELATION_FACTORS) + list(CORRELATION_TARGETS)
    long = targets.select(
        "IDpol",
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables
        ])).alias("kv"),
    ).select("IDpol", "kv.variable", "kv.value")
    ranked = average_ranks(long, ["variable"], "value", name="r")
    fac = ranked.where(F.col("variable").isin(*CORRELATION_FACTORS)).select(
        "IDpol", F.col("variable").alias("factor"), F.col("value").alias("x"), F.col("r").alias("rx")
    )
    tgt = ranked.where(F.col("variable").isin(*CORRELATION_TARGETS)).select(
        "IDpol", F.col("variable").alias("target"), F.col("value").alias("y"), F.col("r").alias("ry")
    )
    corr = fac.join(tgt, on="IDpol").groupBy("factor", "target").agg(
        F.corr("x", "y").alias("pearson"), F.corr("rx", "ry").alias("spearman")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("target").orderBy(F.abs("pearson").desc_nulls_last(), F.col("factor"))
    return corr.withColumn("rank_abs", F.row_number().over(w)).select(
        "factor", "target", "pearson", "spearman", "rank_abs"
    )


def insurance_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality counters over the raw policy and claim tables.

    Claim rows are first folded per (IDpol, ClaimAmount) and then per IDpol, so
    the single full join with the policies sees one row per key.
    """
    t = Tables(spark, data_dir)
    per_value = t.claim.groupBy("IDpol", "ClaimAmount").agg(F.count(F.lit(1)).alias("c"))
    per_policy = per_value.groupBy("IDpol").agg(
        F.sum("c").alias("claim_rows"),
        F.sum(F.col("c") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("ClaimAmount") == 0, F.col("c")).otherwise(0)).alias("zero_rows"),
    )
    pol = t.policy.select("IDpol", "Exposure", "ClaimNb", F.lit(True).alias("_pol"))
    both = pol.join(per_policy, on="IDpol", how="full")
    has_pol = F.col("_pol").isNotNull()
    has_claim = F.col("claim_rows").isNotNull()
    return both.agg(
        F.count_if(has_pol).alias("n_policies"),
        F.count_if(has_pol & (F.col("Exposure") < 0.1)).alias("n_short_exposure"),
        F.count_if(has_pol & (F.col("Exposure") > 1)).alias("n_exposure_over_1"),
        F.count_if(has_pol & (F.col("Exposure") == 0)).alias("n_zero_exposure"),
        F.count_if(has_pol & (F.col("ClaimNb") > 1)).alias("n_multi_claim"),
        F.count_if(has_pol & (F.col("ClaimNb") > 4)).alias("n_claimnb_over_4"),
        F.coalesce(F.sum("claim_rows"), F.lit(0)).cast("bigint").alias("n_claim_rows"),
        F.coalesce(F.sum("zero_rows"), F.lit(0)).cast("bigint").alias("n_zero_amount"),
        F.coalesce(F.sum(F.when(~has_pol, F.col("claim_rows"))), F.lit(0)).cast("bigint").alias("n_orphan_claim_rows"),
        F.count_if(has_pol & (F.col("ClaimNb") > 0) & ~has_claim).alias("n_claims_without_amount"),
        F.count_if(has_pol & (F.col("ClaimNb") == 0) & has_claim).alias("n_amount_without_claim"),
        F.coalesce(F.sum("repeated_rows"), F.lit(0)).cast("bigint").alias("n_repeated_claim_rows"),
    )


def insurance_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline scalars of the processed table as (metric, value) rows."""
    targets = policy_targets(spark, data_dir)
    scalars = targets.agg(
        F.count(F.lit(1)).cast("double").alias("n_rows"),
        F.avg("claim_flag").alias("claim_rate"),
        F.avg("Exposure").alias("mean_exposure"),
        F.sum("ClaimAmount_total").alias("total_claim_amount"),
        F.avg("pure_premium").alias("pp_mean"),
        F.max("pure_premium").alias("pp_max"),
        F.avg("severity").alias("severity_mean"),
        F.count("severity").cast("double").alias("severity_count"),
    )
    pct = exact_percentiles(targets, [], "pure_premium", [0.5, 0.95], ["pp_median", "pp_p95"])
    wide = scalars.withColumn("_k", F.lit(1)).join(pct.withColumn("_k", F.lit(1)), on="_k").drop("_k")
    names = ["n_rows", "claim_rate", "mean_exposure", "total_claim_amount", "pp_mean", "pp_median",
             "pp_p95", "pp_max", "severity_mean", "severity_count"]
    stack = ", ".join(f"'{n}', cast(`{n}` as double)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (metric, value)")


def _band_columns() -> list:
    vehage = F.least(F.col("VehAge"), F.lit(VEHICLE_AGE_CAP))
    return [
        ("Area", F.col("Area")),
        ("VehBrand", F.col("VehBrand")),
        ("Region", F.col("Region")),
        ("VehGas", F.trim(F.col("VehGas"))),
        ("DrivAge", right_closed_band("DrivAge", DRIVER_AGE_EDGES).cast("string")),
        ("BonusMalus", right_closed_band("BonusMalus", BONUS_MALUS_EDGES).cast("string")),
        ("VehPower", right_closed_band("VehPower", VEHICLE_POWER_EDGES).cast("string")),
        ("VehAge", right_closed_band(vehage, VEHICLE_AGE_EDGES).cast("string")),
    ]


def claim_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted claim frequency per (factor, band) with the overall rate.

    Every policy contributes one (factor, band) pair per factor through an
    ``explode``; one aggregation covers all factors.
    """
    from pyspark.sql import Window

    targets = policy_targets(spark, data_dir)
    pairs = targets.select(
        "Exposure", "ClaimNb",
        F.explode(F.array(*[F.struct(F.lit(n).alias("factor"), c.alias("band")) for n, c in _band_columns()])).alias("fb"),
    )
    agg = pairs.groupBy(F.col("fb.factor").alias("factor"), F.col("fb.band").alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Exposure").alias("exposure"),
        F.sum("ClaimNb").cast("bigint").alias("claims"),
    )
    w = Window.partitionBy("factor")
    return agg.select(
        "factor", "band", "n", "exposure", "claims",
        (F.col("claims") / F.col("exposure")).alias("rate"),
        (F.sum("claims").over(w) / F.sum("exposure").over(w)).alias("overall_rate"),
    )


def severity_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median severity per driver-age band, claims with a cost only."""
    targets = policy_targets(spark, data_dir).where(F.col("severity").isNotNull())
    banded = targets.select(right_closed_band("DrivAge", DRIVER_AGE_EDGES).alias("age_band"), "severity")
    stats = banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("n"), F.avg("severity").alias("mean_severity"))
    med = exact_percentiles(banded, ["age_band"], "severity", [0.5], ["median_severity"])
    return stats.join(med, on="age_band", how="left").select("age_band", "n", "mean_severity", "median_severity")


def claim_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim frequency of Area (rows) by vehicle-power group (columns g0..g3)."""
    targets = policy_targets(spark, data_dir)
    grouped = targets.select(
        "Area", right_closed_band("VehPower", VEHICLE_POWER_EDGES).alias("g"), "ClaimNb", "Exposure"
    )
    wide = grouped.groupBy("Area").pivot("g", [0, 1, 2, 3]).agg(
        (F.sum("ClaimNb") / F.sum("Exposure")).alias("rate")
    )
    return wide.select("Area", *[F.col(str(i)).alias(f"g{i}") for i in range(4)])


def pure_premium_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and positive share of pure premium per bonus-malus band."""
    targets = policy_targets(spark, data_dir)
    banded = targets.select(right_closed_band("BonusMalus", BONUS_MALUS_EDGES).alias("bm_band"), "pure_premium")
    stats = banded.groupBy("bm_band").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("pure_premium").alias("mean_pp"),
        F.avg((F.col("pure_premium") > 0).cast("double")).alias("share_positive"),
    )
    med = exact_percentiles(banded, ["bm_band"], "pure_premium", [0.5], ["median_pp"])
    return stats.join(med, on="bm_band", how="left").select("bm_band", "n", "mean_pp", "median_pp", "share_positive")


# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) stating what each job returns; the test-suite compares the jobs with it.
POLICY_TARGETS_SQL = """
WITH totals AS (SELECT IDpol, sum(ClaimAmount) AS amt FROM claim GROUP BY IDpol),
base AS (
  SELECT p.IDpol, least(p.ClaimNb, 4)::INT AS ClaimNb, least(greatest(p.Exposure, 1e-6), 1.0) AS Exposure,
         p.Area, p.VehPower, p.VehAge, p.DrivAge, p.BonusMalus, p.VehBrand, p.VehGas, p.Density, p.Region,
         coalesce(t.amt, 0.0) AS ClaimAmount_total
  FROM policy p LEFT JOIN totals t USING (IDpol))
SELECT *, (ClaimNb > 0)::INT AS claim_flag, ClaimNb AS claim_freq,
       CASE WHEN ClaimNb > 0 AND ClaimAmount_total > 0 THEN ClaimAmount_total / ClaimNb END AS severity,
       ClaimAmount_total / Exposure AS pure_premium
FROM base
"""

_T = f"WITH targets AS ({POLICY_TARGETS_SQL})"

_TARGET_COLUMNS = [
    "IDpol", "ClaimNb", "Exposure", "Area", "VehPower", "VehAge", "DrivAge", "BonusMalus", "VehBrand",
    "VehGas", "Density", "Region", "ClaimAmount_total", "claim_flag", "claim_freq", "severity", "pure_premium",
]
_DOUBLE_TARGET_COLUMNS = {"Exposure", "ClaimAmount_total", "severity", "pure_premium"}

POLICY_NULL_CENSUS_SQL = _T + ",\nc AS (SELECT count(*) AS n_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in _DOUBLE_TARGET_COLUMNS else "") + f") AS {c}"
    for c in _TARGET_COLUMNS
) + " FROM targets)\nSELECT column_name, n_missing, n_missing / n_rows AS share FROM c UNPIVOT (n_missing FOR column_name IN (" + ", ".join(
    _TARGET_COLUMNS
) + ")) WHERE n_missing > 0\n"

FEATURE_TARGET_CORRELATION_SQL = _T + """,
long AS (
  SELECT IDpol, v.variable, v.value FROM targets,
  (VALUES ('VehPower'), ('VehAge'), ('DrivAge'), ('BonusMalus'), ('Density'), ('Exposure'),
          ('pure_premium'), ('claim_freq')) AS v0(variable),
  LATERAL (SELECT v0.variable AS variable, CASE v0.variable
      WHEN 'VehPower' THEN VehPower::DOUBLE WHEN 'VehAge' THEN VehAge::DOUBLE
      WHEN 'DrivAge' THEN DrivAge::DOUBLE WHEN 'BonusMalus' THEN BonusMalus::DOUBLE
      WHEN 'Density' THEN Density::DOUBLE WHEN 'Exposure' THEN Exposure
      WHEN 'pure_premium' THEN pure_premium ELSE claim_freq::DOUBLE END AS value) AS v),
rn AS (SELECT *, row_number() OVER (PARTITION BY variable ORDER BY value, IDpol) AS r0 FROM long),
ranked AS (SELECT *, avg(r0) OVER (PARTITION BY variable, value) AS r FROM rn),
pairs AS (
  SELECT f.variable AS factor, t.variable AS target, f.value AS x, t.value AS y, f.r AS rx, t.r AS ry
  FROM ranked f JOIN ranked t USING (IDpol)
  WHERE f.variable IN ('VehPower','VehAge','DrivAge','BonusMalus','Density','Exposure')
    AND t.variable IN ('pure_premium','claim_freq')),
c AS (SELECT factor, target, corr(x, y) AS pearson, corr(rx, ry) AS spearman FROM pairs GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY target ORDER BY abs(pearson) DESC NULLS LAST, factor)::INT AS rank_abs FROM c
"""

INSURANCE_DATA_QUALITY_SQL = """
SELECT
  (SELECT count(*) FROM policy) AS n_policies,
  (SELECT count(*) FROM policy WHERE Exposure < 0.1) AS n_short_exposure,
  (SELECT count(*) FROM policy WHERE Exposure > 1) AS n_exposure_over_1,
  (SELECT count(*) FROM policy WHERE Exposure = 0) AS n_zero_exposure,
  (SELECT count(*) FROM policy WHERE ClaimNb > 1) AS n_multi_claim,
  (SELECT count(*) FROM policy WHERE ClaimNb > 4) AS n_claimnb_over_4,
  (SELECT count(*) FROM claim) AS n_claim_rows,
  (SELECT count(*) FROM claim WHERE ClaimAmount = 0) AS n_zero_amount,
  (SELECT count(*) FROM claim WHERE IDpol NOT IN (SELECT IDpol FROM policy)) AS n_orphan_claim_rows,
  (SELECT count(*) FROM policy WHERE ClaimNb > 0 AND IDpol NOT IN (SELECT IDpol FROM claim)) AS n_claims_without_amount,
  (SELECT count(*) FROM policy WHERE ClaimNb = 0 AND IDpol IN (SELECT IDpol FROM claim)) AS n_amount_without_claim,
  (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT IDpol, ClaimAmount FROM claim)) FROM claim) AS n_repeated_claim_rows
"""

INSURANCE_DATASET_SUMMARY_SQL = _T + """,
s AS (SELECT count(*)::DOUBLE AS n_rows, avg(claim_flag) AS claim_rate, avg(Exposure) AS mean_exposure,
        sum(ClaimAmount_total) AS total_claim_amount, avg(pure_premium) AS pp_mean,
        quantile_cont(pure_premium, 0.5) AS pp_median, quantile_cont(pure_premium, 0.95) AS pp_p95,
        max(pure_premium) AS pp_max, avg(severity) AS severity_mean, count(severity)::DOUBLE AS severity_count
      FROM targets)
SELECT metric, value FROM s UNPIVOT (value FOR metric IN (n_rows, claim_rate, mean_exposure, total_claim_amount,
  pp_mean, pp_median, pp_p95, pp_max, severity_mean, severity_count))
"""

_BAND = """CASE WHEN {c} IS NULL THEN NULL {whens} ELSE {k} END"""


def _band_sql(c: str, edges) -> str:
    whens = " ".join(f"WHEN {c} <= {e} THEN {i}" for i, e in enumerate(edges))
    return _BAND.format(c=c, whens=whens, k=len(edges))


CLAIM_RATE_BY_BAND_SQL = _T + f""",
pairs AS (
  SELECT 'Area' AS factor, Area AS band, Exposure, ClaimNb FROM targets
  UNION ALL SELECT 'VehBrand', VehBrand, Exposure, ClaimNb FROM targets
  UNION ALL SELECT 'Region', Region, Exposure, ClaimNb FROM targets
  UNION ALL SELECT 'VehGas', trim(VehGas), Exposure, ClaimNb FROM targets
  UNION ALL SELECT 'DrivAge', ({_band_sql('DrivAge', DRIVER_AGE_EDGES)})::VARCHAR, Exposure, ClaimNb FROM targets
  UNION ALL SELECT 'BonusMalus', ({_band_sql('BonusMalus', BONUS_MALUS_EDGES)})::VARCHAR, Exposure, ClaimNb FROM targets
  UNION ALL SELECT 'VehPower', ({_band_sql('VehPower', VEHICLE_POWER_EDGES)})::VARCHAR, Exposure, ClaimNb FROM targets
  UNION ALL SELECT 'VehAge', ({_band_sql('least(VehAge, 20)', VEHICLE_AGE_EDGES)})::VARCHAR, Exposure, ClaimNb FROM targets),
g AS (SELECT factor, band, count(*) AS n, sum(Exposure) AS exposure, sum(ClaimNb)::BIGINT AS claims FROM pairs GROUP BY ALL)
SELECT *, claims / exposure AS rate,
       sum(claims) OVER (PARTITION BY factor) / sum(exposure) OVER (PARTITION BY factor) AS overall_rate
FROM g
"""

SEVERITY_BY_BAND_SQL = _T + f"""
SELECT ({_band_sql('DrivAge', DRIVER_AGE_EDGES)}) AS age_band, count(*) AS n, avg(severity) AS mean_severity,
       quantile_cont(severity, 0.5) AS median_severity
FROM targets WHERE severity IS NOT NULL GROUP BY 1
"""

CLAIM_RATE_MATRIX_SQL = _T + f""",
c AS (SELECT Area, ({_band_sql('VehPower', VEHICLE_POWER_EDGES)}) AS g, ClaimNb, Exposure FROM targets)
SELECT Area,
  sum(ClaimNb) FILTER (WHERE g = 0) / sum(Exposure) FILTER (WHERE g = 0) AS g0,
  sum(ClaimNb) FILTER (WHERE g = 1) / sum(Exposure) FILTER (WHERE g = 1) AS g1,
  sum(ClaimNb) FILTER (WHERE g = 2) / sum(Exposure) FILTER (WHERE g = 2) AS g2,
  sum(ClaimNb) FILTER (WHERE g = 3) / sum(Exposure) FILTER (WHERE g = 3) AS g3
FROM c GROUP BY Area
"""

PURE_PREMIUM_BAND_SUMMARY_SQL = _T + f"""
SELECT ({_band_sql('BonusMalus', BONUS_MALUS_EDGES)}) AS bm_band, count(*) AS n, avg(pure_premium) AS mean_pp,
       quantile_cont(pure_premium, 0.5) AS median_pp, avg((pure_premium > 0)::DOUBLE) AS share_positive
FROM targets GROUP BY 1
"""
