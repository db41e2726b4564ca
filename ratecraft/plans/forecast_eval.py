"""Scoring demand forecasts against the dense sales panel and costing them as inventory orders.

Forecast rows are keyed by (feature_set, origin, store_nbr, family,
horizon_offset); repeated keys are copies and count once. Actuals come from
the dense panel, joined on (date, store_nbr, family); only the panel's days
between the first and last forecast date take part in the join.

Regimes: perishable families are scored day by day over days 1-7;
non-perishable families are scored on their 8-28 day totals (summed per
origin and series before any error is taken).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.metrics import pinball_unit, smape_unit
from ratecraft.operators.ranking import exact_percentiles
from ratecraft.operators.signed_rank import signed_rank_test
from ratecraft.plans.retail import DENSE_PANEL_SQL, PERISHABLE_FAMILIES, SERIES, dense_panel, regime, sales_span
from ratecraft.session import checkpoint_root
from ratecraft.sources.tables import Tables

FORECAST_KEY = ["feature_set", "origin", "store_nbr", "family", "horizon_offset"]
CASE_KEY = ["feature_set", "origin", "store_nbr", "family"]
HORIZON = 28
PERISHABLE_DAYS = (1, 7)
NON_PERISHABLE_DAYS = (8, 28)
QUANTILE_LEVELS = ((0.1, "q10"), (0.5, "q50"), (0.9, "q90"))
# Inventory costs per unit (overage, underage) by regime.
REGIME_COSTS = {"perishable": (0.8, 0.2), "non_perishable": (0.15, 0.85)}
# Alternative cost scenarios: (scenario, regime it changes, overage, underage).
COST_SCENARIOS = (
    ("perishable_low", "perishable", 0.6, 0.4),
    ("perishable_high", "perishable", 0.9, 0.1),
    ("nonperishable_low", "non_perishable", 0.1, 0.9),
    ("nonperishable_high", "non_perishable", 0.25, 0.75),
)


def distinct_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """demand_forecast with repeated keys once (rows equal in the key are copies).

    Copies also agree in their date, so the shuffle that brings them together
    serves the join with the actual sales too.
    """
    forecasts = Tables(spark, data_dir).demand_forecast
    return forecasts.repartition("date", *SERIES).dropDuplicates([*FORECAST_KEY, "date"])


def with_actuals(spark: SparkSession, data_dir: str, forecasts: DataFrame) -> DataFrame:
    """Inner join of rows of demand_forecast to the panel's actual sales on (date, store_nbr, family), plus regime."""
    panel = dense_panel(spark, data_dir).select("date", *SERIES, F.col("sales").alias("actual"))
    actuals = panel.where(F.col("date").between(*map(F.lit, sales_span(Tables(spark, data_dir).demand_forecast))))
    return forecasts.join(actuals, on=["date", *SERIES], how="inner").withColumn("regime", regime())


def scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct forecast rows with a prediction, joined to actuals."""
    return with_actuals(spark, data_dir, distinct_forecasts(spark, data_dir).where(F.col("pred").isNotNull()))


def regime_cases(scored: DataFrame) -> DataFrame:
    """Perishable rows of days 1-7 as single cases; non-perishable days 8-28 summed into one case per series."""
    per = scored.where(
        (F.col("regime") == "perishable") & F.col("horizon_offset").between(*PERISHABLE_DAYS)
    ).select(*CASE_KEY, "regime", F.col("pred").alias("p"), F.col("actual").alias("y"), "q10", "q50", "q90")
    non = scored.where(
        (F.col("regime") == "non_perishable") & F.col("horizon_offset").between(*NON_PERISHABLE_DAYS)
    ).groupBy(*CASE_KEY, "regime").agg(F.sum("pred").alias("p"), F.sum("actual").alias("y")).select(
        *CASE_KEY, "regime", "p", "y",
        F.lit(None).cast("double").alias("q10"), F.lit(None).cast("double").alias("q50"),
        F.lit(None).cast("double").alias("q90"),
    )
    return per.unionByName(non)


def forecast_regime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, sMAPE, bias and (perishable only) pinball losses and 80 % coverage per feature set and regime."""
    return score_by_regime(regime_cases(scored_forecasts(spark, data_dir)))


def score_by_regime(cases: DataFrame) -> DataFrame:
    """The scores of ``forecast_regime_metrics`` for the cases of any forecasts."""
    perishable = F.col("regime") == "perishable"
    err = F.col("p") - F.col("y")
    aggs = [
        F.count(F.lit(1)).alias("n_cases"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(smape_unit("p", "y")).alias("smape"),
        F.when(F.sum("y") != 0, (F.sum("p") - F.sum("y")) / F.sum("y")).alias("bias"),
    ]
    for level, name in QUANTILE_LEVELS:
        aggs.append(F.avg(pinball_unit("y", name, level)).alias(f"pinball_{name}"))
    aggs.append(F.avg(((F.col("q10") <= F.col("y")) & (F.col("y") <= F.col("q90"))).cast("double")).alias("coverage_80"))
    out = cases.groupBy("feature_set", "regime").agg(*aggs)
    return out.select(
        "feature_set", "regime", "n_cases", "mae", "rmse", "smape", "bias",
        *[F.when(perishable, F.col(f"pinball_{n}")).alias(f"pinball_{n}") for _, n in QUANTILE_LEVELS],
        F.when(perishable, F.col("coverage_80")).alias("coverage_80"),
    )


def timeseries_metric_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, sMAPE and RMSLE per feature set over every scored row, with the count of null predictions."""
    forecasts = distinct_forecasts(spark, data_dir)
    nulls = forecasts.groupBy("feature_set").agg(F.count_if(F.col("pred").isNull()).alias("n_null_pred"))
    scored = with_actuals(spark, data_dir, forecasts.where(F.col("pred").isNotNull()))
    err = F.col("pred") - F.col("actual")
    le = F.log1p(F.greatest("pred", F.lit(0.0))) - F.log1p(F.greatest("actual", F.lit(0.0)))
    scores = scored.groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(smape_unit("pred", "actual")).alias("smape"),
        F.sqrt(F.avg(le * le)).alias("rmsle"),
    )
    return nulls.join(scores, on="feature_set", how="left").select(
        "feature_set", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "n_null_pred", "rmse", "mae", "smape", "rmsle"
    )


def mase_by_origin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' forecast error scaled by its weekly-seasonal naive error on history up to the origin."""
    scored = scored_forecasts(spark, data_dir)
    per = scored.groupBy(*CASE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("pred") - F.col("actual"))).alias("mae")
    )
    panel = dense_panel(spark, data_dir).select("date", *SERIES, "sales")
    w = Window.partitionBy(*SERIES).orderBy("date")
    seasonal = F.abs(F.col("sales") - F.lag("sales", 7).over(w))
    running = panel.select("date", *SERIES, seasonal.alias("_d")).select(
        F.col("date").alias("origin"), *SERIES,
        F.avg("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("scale"),
    )
    origins = Tables(spark, data_dir).demand_forecast.select("origin").distinct()
    scales = running.join(F.broadcast(origins), on="origin", how="left_semi")
    checkpoint_root(spark)
    series = per.join(scales, on=["origin", *SERIES], how="left").withColumn(
        "mase", F.when(F.col("scale") != 0, F.col("mae") / F.col("scale"))
    ).checkpoint()
    valid = series.where(F.col("mase").isNotNull())
    mean = valid.groupBy("feature_set").agg(F.avg("mase").alias("mase"), F.count(F.lit(1)).alias("n"))
    med = exact_percentiles(valid, ["feature_set"], "mase", [0.5], ["mae"])
    summary = mean.join(med, on="feature_set", how="left").select(
        "feature_set", F.lit(None).cast("date").alias("origin"), F.lit(None).cast("long").alias("store_nbr"),
        F.lit(None).cast("string").alias("family"), "n", "mae", F.lit(None).cast("double").alias("scale"), "mase",
    )
    cols = ["feature_set", "origin", "store_nbr", "family", "n", "mae", "scale", "mase"]
    return series.select(*cols).unionByName(summary.select(*cols))


def series_regime_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and series: the error in the series' own regime window.

    Sums differ in their last bits with the order of the rows. Nine decimals keep
    equal errors of two feature sets equal, whatever the partitioning.
    """
    cases = regime_cases(scored_forecasts(spark, data_dir))
    per = cases.groupBy(*CASE_KEY, "regime").agg(F.round(F.avg(F.abs(F.col("p") - F.col("y"))), 9).alias("mae"))
    return per.select(
        "feature_set", "origin", "store_nbr", "family",
        F.concat_ws("__", F.col("store_nbr").cast("string"), "family").alias("series_id"), "regime", "mae",
    )


def feature_set_wilcoxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired signed-rank test of per-series regime MAE between every two feature sets."""
    checkpoint_root(spark)
    mae = series_regime_mae(spark, data_dir).checkpoint()
    a = mae.select("origin", *SERIES, F.col("feature_set").alias("feature_set_a"), F.col("mae").alias("mae_a"))
    b = mae.select("origin", *SERIES, F.col("feature_set").alias("feature_set_b"), F.col("mae").alias("mae_b"))
    pairs = a.join(b, on=["origin", *SERIES]).where(F.col("feature_set_a") < F.col("feature_set_b")).withColumn(
        "d", F.col("mae_a") - F.col("mae_b")).checkpoint()
    keys = ["feature_set_a", "feature_set_b"]
    test = signed_rank_test(pairs, keys, "d", ["origin", *SERIES])
    counts = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg((F.col("d") < 0).cast("double")).alias("a_better_share"))
    med = exact_percentiles(pairs, keys, "d", [0.5], ["median_diff"])
    return counts.join(test, on=keys).join(med, on=keys).select(
        *keys, "n_pairs", "m", "w_stat", "p_value", "median_diff", "a_better_share")


def calibration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct forecast rows joined to actuals over all horizons (null pred allowed)."""
    return with_actuals(spark, data_dir, distinct_forecasts(spark, data_dir))


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of actuals at or below each forecast quantile against its nominal level."""
    rows = calibration_rows(spark, data_dir)
    long = rows.select(
        "feature_set", "regime", "actual",
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(n).alias("q")) for lv, n in QUANTILE_LEVELS])).alias("l"),
    )
    out = long.groupBy("feature_set", "regime", F.col("l.level").alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("actual") <= F.col("l.q")).cast("double")).alias("observed"))
    return out.withColumn("gap", F.col("observed") - F.col("level"))


def order_quantity(tau: F.Column) -> F.Column:
    """Piecewise-linear interpolation of (0.1, q10), (0.5, q50), (0.9, q90) at tau, flat beyond, floored at 0."""
    q10, q50, q90 = F.col("q10"), F.col("q50"), F.col("q90")
    q = (
        F.when(tau <= 0.1, q10)
        .when(tau <= 0.5, q10 + (tau - F.lit(0.1)) / F.lit(0.4) * (q50 - q10))
        .when(tau < 0.9, q50 + (tau - F.lit(0.5)) / F.lit(0.4) * (q90 - q50))
        .otherwise(q90)
    )
    return F.greatest(q, F.lit(0.0))


def _costs(rows: DataFrame, over: F.Column, under: F.Column) -> DataFrame:
    tau = under / (under + over)
    qty = order_quantity(tau)
    cost = over * F.greatest(qty - F.col("actual"), F.lit(0.0)) + under * F.greatest(F.col("actual") - qty, F.lit(0.0))
    return rows.withColumn("order_qty", qty).withColumn("cost", cost)


def _regime_cost(which: int) -> F.Column:
    return F.when(F.col("regime") == "perishable", F.lit(REGIME_COSTS["perishable"][which])).otherwise(
        F.lit(REGIME_COSTS["non_perishable"][which]))


def regime_costs(rows: DataFrame) -> DataFrame:
    """Add ``order_qty`` and its ``cost`` at the regime's own cost ratio; rows have regime, quantiles and actual."""
    return _costs(rows, _regime_cost(0), _regime_cost(1))


def regime_orders(rows: DataFrame) -> DataFrame:
    """Add ``order_qty`` at the regime's own cost ratio."""
    return rows.withColumn("order_qty", order_quantity(_regime_cost(1) / (_regime_cost(0) + _regime_cost(1))))


def newsvendor_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of ordering at the regime's critical-ratio quantile, per forecast row."""
    rows = calibration_rows(spark, data_dir)
    return regime_costs(rows).select(
        "feature_set", "origin", "date", "horizon_offset", "store_nbr", "family", "regime", "q10", "q50", "q90",
        "actual", "order_qty", "cost",
    )


def newsvendor_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean cost per feature set and regime, with a 'total' row per feature set and shares of it."""
    costs = newsvendor_costs(spark, data_dir)
    rolled = costs.rollup("feature_set", "regime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("total_cost"), F.avg("cost").alias("mean_cost"),
        F.grouping("regime").alias("_g"),
    ).where(F.col("feature_set").isNotNull())
    rolled = rolled.withColumn("regime", F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("regime")))
    total = F.max(F.when(F.col("_g") == 1, F.col("total_cost"))).over(Window.partitionBy("feature_set"))
    return rolled.select(
        "feature_set", "regime", "n", "total_cost", "mean_cost",
        F.when(total != 0, F.col("total_cost") / total).alias("share_of_total"),
    )


def cost_ratio_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per cost scenario: the base costs and four scenarios that change one regime's cost ratio."""
    rows = calibration_rows(spark, data_dir)
    base_over, base_under = _regime_cost(0), _regime_cost(1)
    scenarios = [F.struct(F.lit("base").alias("scenario"), base_over.alias("over"), base_under.alias("under"))]
    for name, reg, over, under in COST_SCENARIOS:
        hit = F.col("regime") == reg
        scenarios.append(F.struct(
            F.lit(name).alias("scenario"),
            F.when(hit, F.lit(over)).otherwise(base_over).alias("over"),
            F.when(hit, F.lit(under)).otherwise(base_under).alias("under"),
        ))
    exploded = rows.select("*", F.explode(F.array(*scenarios)).alias("sc"))
    costed = _costs(exploded, F.col("sc.over"), F.col("sc.under"))
    return costed.groupBy(F.col("sc.scenario").alias("scenario"), "feature_set", "regime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("total_cost"), F.avg("cost").alias("mean_cost"))


def cost_by_family_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per family, and per day with its running total, for each feature set."""
    costs = newsvendor_costs(spark, data_dir).groupBy("feature_set", "family", "date").agg(F.sum("cost").alias("cost"))
    fam = costs.groupBy("feature_set", "family").agg(F.sum("cost").alias("cost")).select(
        "feature_set", F.lit("family").alias("kind"), "family", F.lit(None).cast("date").alias("date"), "cost",
        F.lit(None).cast("double").alias("cumulative"))
    day = costs.groupBy("feature_set", "date").agg(F.sum("cost").alias("cost"))
    running = F.sum("cost").over(Window.partitionBy("feature_set").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    day = day.select("feature_set", F.lit("date").alias("kind"), F.lit(None).cast("string").alias("family"), "date",
                     "cost", running.alias("cumulative"))
    return fam.unionByName(day)


def forecast_artifact_validation(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Validation counts per feature set: expected rows, nulls, negatives, horizon range, bad dates, crossings, repeats."""
    raw = Tables(spark, data_dir).demand_forecast
    return validate_forecast_table(raw, horizon)


def validate_forecast_table(forecasts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    cols = forecasts.columns
    per_row = forecasts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    checks = per_row.groupBy("feature_set").agg(
        F.sum("_c").alias("n_rows"),
        F.countDistinct("origin").alias("n_origins"),
        F.countDistinct("store_nbr", "family").alias("n_series"),
        F.sum(F.when(F.col("pred").isNull(), F.col("_c")).otherwise(0)).alias("n_null_pred"),
        F.sum(F.when(F.col("pred") < 0, F.col("_c")).otherwise(0)).alias("n_negative_pred"),
        F.min("horizon_offset").alias("min_h"),
        F.max("horizon_offset").alias("max_h"),
        F.sum(F.when(F.col("date") != F.date_add("origin", F.col("horizon_offset")), F.col("_c")).otherwise(0)).alias("n_bad_date"),
        F.sum(F.when((F.col("q10") > F.col("q50")) | (F.col("q50") > F.col("q90")), F.col("_c")).otherwise(0)).alias("n_crossing"),
        F.sum(F.col("_c") - 1).alias("n_repeated"),
    )
    expected = F.col("n_origins") * F.col("n_series") * F.lit(horizon)
    out = checks.select(
        "feature_set", F.col("n_rows").cast("bigint").alias("n_rows"), "n_origins", "n_series",
        expected.cast("bigint").alias("expected_rows"),
        *[F.col(c).cast("bigint").alias(c) for c in ("n_null_pred", "n_negative_pred")],
        "min_h", "max_h",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_bad_date", "n_crossing", "n_repeated")],
    )
    passed = (
        (F.col("n_rows") == F.col("expected_rows")) & (F.col("n_null_pred") == 0) & (F.col("n_negative_pred") == 0)
        & (F.col("n_bad_date") == 0) & (F.col("n_crossing") == 0) & (F.col("n_repeated") == 0)
        & (F.col("min_h") == 1) & (F.col("max_h") == horizon)
    )
    return out.withColumn("passed", passed)


def require_valid_forecasts(forecasts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Validate a forecast table before publishing it; raises when any feature set fails."""
    report = validate_forecast_table(forecasts, horizon)
    failed = report.where(~F.col("passed")).select("feature_set").limit(20).collect()
    if failed:
        raise ValueError(f"forecast validation failed for {[r[0] for r in failed]}")
    return report


# Reference SQL (DuckDB; raw tables as views).
_PER = "(" + ", ".join(f"'{f}'" for f in PERISHABLE_FAMILIES) + ")"
_SC = f"WITH panel AS ({DENSE_PANEL_SQL})," + f"""
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature_set, origin, store_nbr, family, horizon_offset) AS _o
      FROM demand_forecast) WHERE _o = 1),
j AS (SELECT f.*, p.sales AS actual, CASE WHEN f.family IN {_PER} THEN 'perishable' ELSE 'non_perishable' END AS regime
      FROM f JOIN panel p USING (date, store_nbr, family)),
sc AS (SELECT * FROM j WHERE pred IS NOT NULL),
cases AS (SELECT feature_set, origin, store_nbr, family, regime, pred AS p, actual AS y, q10, q50, q90 FROM sc
          WHERE regime = 'perishable' AND horizon_offset BETWEEN 1 AND 7
          UNION ALL
          SELECT feature_set, origin, store_nbr, family, regime, sum(pred), sum(actual), NULL, NULL, NULL FROM sc
          WHERE regime = 'non_perishable' AND horizon_offset BETWEEN 8 AND 28 GROUP BY ALL)"""

_SMAPE = "CASE WHEN abs({p}) + abs({y}) = 0 THEN 0 ELSE 2 * abs({p} - {y}) / (abs({p}) + abs({y})) END"

FORECAST_REGIME_METRICS_SQL = _SC + f"""
SELECT feature_set, regime, count(*) AS n_cases, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
  avg({_SMAPE.format(p='p', y='y')}) AS smape, CASE WHEN sum(y) <> 0 THEN (sum(p) - sum(y)) / sum(y) END AS bias,
  CASE WHEN regime = 'perishable' THEN avg(greatest(0.1 * (y - q10), -0.9 * (y - q10))) END AS pinball_q10,
  CASE WHEN regime = 'perishable' THEN avg(greatest(0.5 * (y - q50), -0.5 * (y - q50))) END AS pinball_q50,
  CASE WHEN regime = 'perishable' THEN avg(greatest(0.9 * (y - q90), -0.1 * (y - q90))) END AS pinball_q90,
  CASE WHEN regime = 'perishable' THEN avg((q10 <= y AND y <= q90)::DOUBLE) END AS coverage_80
FROM cases GROUP BY feature_set, regime
"""

TIMESERIES_METRIC_BUNDLE_SQL = _SC + f""",
nn AS (SELECT feature_set, count(*) FILTER (WHERE pred IS NULL) AS n_null_pred FROM f GROUP BY ALL),
m AS (SELECT feature_set, count(*) AS n, sqrt(avg((pred - actual) * (pred - actual))) AS rmse, avg(abs(pred - actual)) AS mae,
  avg({_SMAPE.format(p='pred', y='actual')}) AS smape,
  sqrt(avg(pow(ln(1 + greatest(pred, 0)) - ln(1 + greatest(actual, 0)), 2))) AS rmsle FROM sc GROUP BY ALL)
SELECT nn.feature_set, coalesce(m.n, 0) AS n, n_null_pred, rmse, mae, smape, rmsle FROM nn LEFT JOIN m USING (feature_set)
"""

SERIES_REGIME_MAE_SQL = _SC + """
SELECT feature_set, origin, store_nbr, family, store_nbr::VARCHAR || '__' || family AS series_id, regime, avg(abs(p - y)) AS mae
FROM cases GROUP BY ALL
"""

MASE_BY_ORIGIN_SERIES_SQL = _SC + """,
per AS (SELECT feature_set, origin, store_nbr, family, count(*) AS n, avg(abs(pred - actual)) AS mae FROM sc GROUP BY ALL),
d AS (SELECT date, store_nbr, family, abs(sales - lag(sales, 7) OVER (PARTITION BY store_nbr, family ORDER BY date)) AS d FROM panel),
scl AS (SELECT date AS origin, store_nbr, family, avg(d) OVER (PARTITION BY store_nbr, family ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS scale FROM d),
s AS (SELECT per.*, scl.scale, CASE WHEN scl.scale <> 0 THEN per.mae / scl.scale END AS mase FROM per LEFT JOIN scl USING (origin, store_nbr, family))
SELECT feature_set, origin, store_nbr, family, n, mae, scale, mase FROM s
UNION ALL
SELECT feature_set, NULL, NULL, NULL, count(*), quantile_cont(mase, 0.5), NULL, avg(mase) FROM s WHERE mase IS NOT NULL GROUP BY feature_set
"""

_CAL = _SC.replace("sc AS (SELECT * FROM j WHERE pred IS NOT NULL),", "sc AS (SELECT * FROM j),")

QUANTILE_CALIBRATION_SQL = _CAL + """
SELECT feature_set, regime, level, count(*) AS n, avg((actual <= q)::DOUBLE) AS observed, avg((actual <= q)::DOUBLE) - level AS gap
FROM (SELECT feature_set, regime, actual, 0.1 AS level, q10 AS q FROM j UNION ALL
      SELECT feature_set, regime, actual, 0.5, q50 FROM j UNION ALL SELECT feature_set, regime, actual, 0.9, q90 FROM j)
GROUP BY feature_set, regime, level
"""

_Q = """greatest(CASE WHEN {t} <= 0.1 THEN q10 WHEN {t} <= 0.5 THEN q10 + ({t} - 0.1) / 0.4 * (q50 - q10)
  WHEN {t} < 0.9 THEN q50 + ({t} - 0.5) / 0.4 * (q90 - q50) ELSE q90 END, 0)"""

_COSTED = _CAL + """,
cr AS (SELECT j.*, CASE WHEN regime = 'perishable' THEN 0.8 ELSE 0.15 END AS ov,
  CASE WHEN regime = 'perishable' THEN 0.2 ELSE 0.85 END AS un FROM j),
qq AS (SELECT cr.*, """ + _Q.format(t="(un / (un + ov))") + """ AS order_qty FROM cr),
costed AS (SELECT *, ov * greatest(order_qty - actual, 0) + un * greatest(actual - order_qty, 0) AS cost FROM qq)"""

NEWSVENDOR_COSTS_SQL = _COSTED + """
SELECT feature_set, origin, date, horizon_offset, store_nbr, family, regime, q10, q50, q90, actual, order_qty, cost FROM costed
"""

NEWSVENDOR_COST_SUMMARY_SQL = _COSTED + """,
r AS (SELECT feature_set, regime, count(*) AS n, sum(cost) AS total_cost, avg(cost) AS mean_cost FROM costed GROUP BY ALL
      UNION ALL SELECT feature_set, 'total', count(*), sum(cost), avg(cost) FROM costed GROUP BY ALL)
SELECT *, CASE WHEN max(total_cost) FILTER (WHERE regime = 'total') OVER (PARTITION BY feature_set) <> 0
  THEN total_cost / max(total_cost) FILTER (WHERE regime = 'total') OVER (PARTITION BY feature_set) END AS share_of_total FROM r
"""

COST_BY_FAMILY_AND_DATE_SQL = _COSTED + """
SELECT feature_set, 'family' AS kind, family, NULL::DATE AS date, sum(cost) AS cost, NULL::DOUBLE AS cumulative FROM costed GROUP BY ALL
UNION ALL
SELECT feature_set, 'date', NULL, date, c, sum(c) OVER (PARTITION BY feature_set ORDER BY date) FROM
  (SELECT feature_set, date, sum(cost) AS c FROM costed GROUP BY ALL)
"""

COST_RATIO_SENSITIVITY_SQL = _CAL + """,
sc2 AS (SELECT * FROM (VALUES ('base', 'perishable', 0.8, 0.2), ('base', 'non_perishable', 0.15, 0.85),
  ('perishable_low', 'perishable', 0.6, 0.4), ('perishable_low', 'non_perishable', 0.15, 0.85),
  ('perishable_high', 'perishable', 0.9, 0.1), ('perishable_high', 'non_perishable', 0.15, 0.85),
  ('nonperishable_low', 'perishable', 0.8, 0.2), ('nonperishable_low', 'non_perishable', 0.1, 0.9),
  ('nonperishable_high', 'perishable', 0.8, 0.2), ('nonperishable_high', 'non_perishable', 0.25, 0.75))
  AS t(scenario, regime, ov, un)),
cr AS (SELECT j.*, scenario, ov, un FROM j JOIN sc2 USING (regime)),
qq AS (SELECT cr.*, """ + _Q.format(t="(un / (un + ov))") + """ AS order_qty FROM cr)
SELECT scenario, feature_set, regime, count(*) AS n, sum(ov * greatest(order_qty - actual, 0) + un * greatest(actual - order_qty, 0)) AS total_cost,
  avg(ov * greatest(order_qty - actual, 0) + un * greatest(actual - order_qty, 0)) AS mean_cost
FROM qq GROUP BY scenario, feature_set, regime
"""

FORECAST_ARTIFACT_VALIDATION_SQL = """
WITH c AS (SELECT *, count(*) AS _c FROM demand_forecast GROUP BY ALL),
a AS (SELECT feature_set, sum(_c)::BIGINT AS n_rows, count(DISTINCT origin) AS n_origins,
  count(DISTINCT (store_nbr, family)) AS n_series,
  coalesce(sum(_c) FILTER (WHERE pred IS NULL), 0)::BIGINT AS n_null_pred,
  coalesce(sum(_c) FILTER (WHERE pred < 0), 0)::BIGINT AS n_negative_pred,
  min(horizon_offset) AS min_h, max(horizon_offset) AS max_h,
  coalesce(sum(_c) FILTER (WHERE date <> origin + horizon_offset), 0)::BIGINT AS n_bad_date,
  coalesce(sum(_c) FILTER (WHERE q10 > q50 OR q50 > q90), 0)::BIGINT AS n_crossing,
  sum(_c - 1)::BIGINT AS n_repeated FROM c GROUP BY feature_set)
SELECT feature_set, n_rows, n_origins, n_series, n_origins * n_series * 28 AS expected_rows, n_null_pred, n_negative_pred,
  min_h, max_h, n_bad_date, n_crossing, n_repeated,
  n_rows = n_origins * n_series * 28 AND n_null_pred = 0 AND n_negative_pred = 0 AND n_bad_date = 0 AND n_crossing = 0
  AND n_repeated = 0 AND min_h = 1 AND max_h = 28 AS passed
FROM a
"""
