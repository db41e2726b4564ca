"""Scoring and comparing pricing models from their stored predictions.

Predictions are kept long, one row per (policy, model). Jobs that compare two
models gather them into one row per policy (a single aggregation on IDpol,
which co-partitions with the join to the policy targets) and then unfold its
pairs of models with ``explode``, for any number of models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_finite
from ratecraft.functions.metrics import tweedie_unit, weighted_mean
from ratecraft.operators.ranking import average_ranks, exact_percentiles, row_positions
from ratecraft.operators.scoring import pricing_scores, rank_auc, with_equal_count_bins
from ratecraft.operators.trends import centred_means
from ratecraft.plans.insurance import POLICY_TARGETS_SQL, policy_targets
from ratecraft.plans.pricing_splits import cv_fold_assignment
from ratecraft.sources.tables import Tables


def _valid(pred: str = "pred") -> F.Column:
    return is_finite(pred) & (F.col(pred) > 0)


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """policy_prediction joined to the pricing targets: y = pure premium, w = clipped exposure."""
    preds = Tables(spark, data_dir).policy_prediction
    targets = policy_targets(spark, data_dir).select(
        "IDpol", F.col("pure_premium").alias("y"), F.col("Exposure").alias("w"), "claim_flag", "ClaimAmount_total"
    )
    return preds.join(targets, on="IDpol", how="inner")


def pricing_metric_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted deviances, errors and normalized Gini per model; invalid predictions counted apart."""
    scored = scored_predictions(spark, data_dir)
    excluded = scored.groupBy("model").agg(F.count_if(~_valid()).alias("n_excluded"))
    scores = pricing_scores(scored.where(_valid()), ["model"])
    return excluded.join(scores, on="model", how="left").select(
        "model", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "n_excluded",
        "tweedie_dev_1_5", "poisson_dev", "rmse", "mae", "gini",
    )


def auc_gini_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model ranks claim policies above the others: AUC and 2 AUC - 1."""
    scored = scored_predictions(spark, data_dir).where(F.col("pred").isNotNull() & ~F.isnan("pred"))
    return rank_auc(scored, ["model"], "IDpol", "pred", "claim_flag")


def _binned_means(spark: SparkSession, data_dir: str, bins: int) -> DataFrame:
    scored = scored_predictions(spark, data_dir).where(is_finite("pred"))
    binned = with_equal_count_bins(scored, ["model"], ["pred", "IDpol"], bins)
    return binned.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("pred").alias("mean_pred"),
        F.avg("y").alias("mean_actual"),
        (F.sum("ClaimAmount_total") / F.sum("w")).alias("actual_rate"),
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction vs mean actual pure premium over ten equal-count prediction bins per model."""
    return _binned_means(spark, data_dir, 10)


def rank_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted pure premium over 50 equal-count prediction bins per model."""
    return _binned_means(spark, data_dir, 50).drop("actual_rate")


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total claim cost in the riskiest tenth by each model's order, and by the perfect order."""
    scored = scored_predictions(spark, data_dir).where(is_finite("pred"))
    both = scored.select(
        "model", "IDpol", "ClaimAmount_total",
        F.explode(F.array(
            F.struct(F.lit("model").alias("kind"), F.col("pred").alias("v")),
            F.struct(F.lit("perfect").alias("kind"), F.col("ClaimAmount_total").alias("v")),
        )).alias("kv"),
    ).select("model", "IDpol", "ClaimAmount_total", F.col("kv.kind").alias("kind"), F.col("kv.v").alias("v"))
    ranked = row_positions(both, ["model", "kind"], [F.col("v").desc(), F.col("IDpol")], name="r")
    counts = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    ranked = ranked.join(F.broadcast(counts), on="model")
    top = ranked.groupBy("model", "n").agg(
        F.sum("ClaimAmount_total").alias("_tot2"),
        F.sum(F.when((F.col("kind") == "model") & (F.col("r") <= F.floor(F.col("n") * 0.1)), F.col("ClaimAmount_total")).otherwise(0.0)).alias("_top"),
        F.sum(F.when((F.col("kind") == "perfect") & (F.col("r") <= F.floor(F.col("n") * 0.1)), F.col("ClaimAmount_total")).otherwise(0.0)).alias("_perf"),
    )
    total = F.col("_tot2") / F.lit(2.0)
    return top.select(
        "model", "n",
        F.when(total != 0, F.col("_top") / total).alias("top10_share"),
        F.when(total != 0, F.col("_perf") / total).alias("perfect_share"),
    )


def mean_rescale_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each model so its exposure-weighted mean matches the actuals; deviance before and after."""
    valid = scored_predictions(spark, data_dir).where(_valid())
    factors = valid.groupBy("model").agg(
        (F.sum(F.col("w") * F.col("y")) / F.sum(F.col("w") * F.col("pred"))).alias("factor")
    )
    rescaled = valid.join(F.broadcast(factors), on="model")
    return rescaled.groupBy("model", "factor").agg(
        weighted_mean(tweedie_unit("y", "pred"), "w").alias("dev_before"),
        weighted_mean(tweedie_unit("y", F.col("factor") * F.col("pred")), "w").alias("dev_after"),
    )


def book_value_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium, losses, loss ratio and profit if one model priced the whole book, ranked by profit."""
    valid = scored_predictions(spark, data_dir).where(_valid())
    book = valid.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("pred") * F.col("w")).alias("total_premium"),
        F.sum(F.col("y") * F.col("w")).alias("total_losses"),
    )
    book = book.select(
        "model", "n", "total_premium", "total_losses",
        F.when(F.col("total_premium") != 0, F.col("total_losses") / F.col("total_premium")).alias("loss_ratio"),
        (F.col("total_premium") - F.col("total_losses")).alias("profit"),
    )
    return book.withColumn("rank", F.row_number().over(Window.orderBy(F.col("profit").desc(), F.col("model"))))


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of null, NaN, infinite, non-positive and tiny predictions and the spread of finite ones."""
    preds = Tables(spark, data_dir).policy_prediction
    fin = is_finite("pred")
    counts = preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pred").isNull()).alias("n_null"),
        F.count_if(F.isnan("pred")).alias("n_nan"),
        F.count_if(F.col("pred").isNotNull() & ~F.isnan("pred") & (F.abs("pred") == F.lit(float("inf")))).alias("n_inf"),
        F.count_if(fin & (F.col("pred") <= 0)).alias("n_nonpos"),
        F.count_if(fin & (F.col("pred") <= 1e-8)).alias("n_tiny"),
        F.min(F.when(fin, F.col("pred"))).alias("min"),
        F.max(F.when(fin, F.col("pred"))).alias("max"),
        F.avg(F.when(fin, F.col("pred"))).alias("mean"),
    )
    pct = exact_percentiles(preds.where(fin), ["model"], "pred", [0.5, 0.9, 0.99, 0.999], ["p50", "p90", "p99", "p999"])
    return counts.join(pct, on="model", how="left").select(
        "model", "n", "n_null", "n_nan", "n_inf", "n_nonpos", "n_tiny", "min", "p50", "p90", "p99", "p999", "max", "mean"
    )


def model_pairs(
    spark: SparkSession, data_dir: str, ordered: bool = True, positive: bool = True,
    models: Sequence[str] | None = None, with_targets: bool = True,
) -> DataFrame:
    """One row per (policy, model pair) where both models have a valid prediction.

    Columns IDpol, model_a, model_b, pred_a, pred_b, y, w. ``ordered`` gives
    every ordered pair a != b, otherwise a < b. ``positive`` requires finite
    pred > 0, otherwise finite pred. Without ``with_targets`` the policy
    targets are not joined and y, w are null.
    """
    ok = (_valid() if positive else is_finite("pred")) & F.col("model").isNotNull()
    if models is not None:
        ok = ok & F.col("model").isin(*models)
    valid = Tables(spark, data_dir).policy_prediction.where(ok)
    # One row per policy with its predictions by model. Of repeated ones the largest stays, the last of its model in the sorted array.
    by_policy = valid.groupBy("IDpol").agg(F.array_sort(F.collect_set(F.struct("model", "pred"))).alias("all"))
    by_policy = by_policy.select("IDpol", F.filter(
        "all", lambda p, i: ~F.coalesce(F.get("all", i + 1)["model"] == p["model"], F.lit(False))
    ).alias("preds"))
    if with_targets:
        targets = policy_targets(spark, data_dir).select(
            "IDpol", F.col("pure_premium").alias("y"), F.col("Exposure").alias("w")
        )
        by_policy = by_policy.join(targets, on="IDpol", how="inner")
    else:
        by_policy = by_policy.withColumn("y", F.lit(None).cast("double")).withColumn("w", F.lit(None).cast("double"))
    first = by_policy.select("IDpol", "y", "w", "preds", F.explode("preds").alias("a"))
    others = F.filter("preds", lambda b: b["model"] != F.col("a.model") if ordered else b["model"] > F.col("a.model"))
    return first.select("IDpol", "y", "w", "a", F.explode(others).alias("b")).select(
        "IDpol", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"),
        F.col("a.pred").alias("pred_a"), F.col("b.pred").alias("pred_b"), "y", "w",
    )


def _auction_rows(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "*",
        (F.col("pred_a") * F.col("w")).alias("premium_a"),
        (F.col("pred_b") * F.col("w")).alias("premium_b"),
        (F.col("y") * F.col("w")).alias("loss"),
    ).withColumn("side", F.when(F.col("premium_a") < F.col("premium_b"), F.lit("a")).otherwise(F.lit("b")))


def _auction_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, side): the auction measures; both sides appear for every key present."""
    won = rows.groupBy(*keys, "side").agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum(F.when(F.col("side") == "a", F.col("premium_a")).otherwise(F.col("premium_b"))).alias("total_premium"),
        F.sum("loss").alias("total_losses"),
    )
    present = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    skeleton = present.select(*keys, "_rows", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("side"))
    full = skeleton.join(won, on=[*keys, "side"], how="left")
    n = F.coalesce(F.col("n_policies"), F.lit(0)).cast("bigint")
    prem = F.coalesce(F.col("total_premium"), F.lit(0.0))
    loss = F.coalesce(F.col("total_losses"), F.lit(0.0))
    return full.select(
        *keys, "side",
        n.alias("n_policies"),
        (n / F.col("_rows")).alias("pct_policies"),
        prem.alias("total_premium"),
        loss.alias("total_losses"),
        F.when(prem != 0, loss / prem).alias("loss_ratio"),
        (prem - loss).alias("profit"),
        F.when(n > 0, loss / n).alias("avg_actual_risk"),
    )


def premium_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-insurer market for every ordered model pair: lower premium wins, ties go to the second model."""
    rows = _auction_rows(model_pairs(spark, data_dir))
    return _auction_measures(rows, ["model_a", "model_b"])


def _quantile_edge_bins(df: DataFrame, keys: list[str], value: str, name: str, q: int = 10) -> DataFrame:
    """Bins from the 0, 1/q, ..., 1 percentiles of ``value`` per group, duplicate edges dropped.

    Bins are right-closed and the first also holds the minimum; numbering 1.. in
    edge order. The edge table has one small row per group and is broadcast.
    """
    probs = [i / q for i in range(q + 1)]
    pct = exact_percentiles(df, keys, value, probs, [f"_e{i}" for i in range(q + 1)])
    edges = pct.select(*keys, F.array_distinct(F.array(*[F.col(f"_e{i}") for i in range(q + 1)])).alias("_edges"))
    joined = df.join(F.broadcast(edges), on=keys, how="inner")
    upper = F.slice(F.col("_edges"), 2, q + 1)
    return joined.withColumn(
        name, (F.size(F.filter(upper, lambda e: e < F.col(value))) + F.lit(1)).cast("int")
    ).drop("_edges")


def auction_by_risk_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-model auction within each decile of the first model's prediction."""
    rows = _auction_rows(model_pairs(spark, data_dir))
    binned = _quantile_edge_bins(rows, ["model_a", "model_b"], "pred_a", "decile")
    return _auction_measures(binned, ["model_a", "model_b", "decile"])


def auction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit advantage and market share of the row model against the column model."""
    auction = premium_auction(spark, data_dir)
    wide = auction.groupBy("model_a", "model_b").agg(
        F.max(F.when(F.col("side") == "a", F.col("profit"))).alias("_pa"),
        F.max(F.when(F.col("side") == "b", F.col("profit"))).alias("_pb"),
        F.max(F.when(F.col("side") == "a", F.col("pct_policies"))).alias("share"),
    )
    return wide.select(
        F.col("model_a").alias("row_model"), F.col("model_b").alias("col_model"),
        (F.col("_pa") - F.col("_pb")).alias("profit_diff"), "share",
    )


def double_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted actual and predicted premiums per decile of the prediction ratio of two models."""
    pairs = model_pairs(spark, data_dir).withColumn("ratio", F.col("pred_a") / F.col("pred_b"))
    binned = _quantile_edge_bins(pairs, ["model_a", "model_b"], "ratio", "bin")
    return binned.groupBy("model_a", "model_b", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("w").alias("exposure"),
        weighted_mean("y", "w").alias("actual"),
        weighted_mean("pred_a", "w").alias("mean_a"),
        weighted_mean("pred_b", "w").alias("mean_b"),
    )


def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, Spearman and absolute-difference statistics for every unordered model pair."""
    pairs = model_pairs(spark, data_dir, ordered=False, positive=False, with_targets=False)
    keys = ["model_a", "model_b"]
    sides = pairs.select(
        *keys, "IDpol",
        F.explode(F.array(
            F.struct(F.lit("a").alias("side"), F.col("pred_a").alias("v")),
            F.struct(F.lit("b").alias("side"), F.col("pred_b").alias("v")),
        )).alias("s"),
    ).select(*keys, "IDpol", F.col("s.side").alias("side"), F.col("s.v").alias("v"))
    ranked = average_ranks(sides, [*keys, "side"], "v", name="r")
    ra = ranked.where(F.col("side") == "a").select(*keys, "IDpol", F.col("r").alias("ra"))
    rb = ranked.where(F.col("side") == "b").select(*keys, "IDpol", F.col("r").alias("rb"))
    with_ranks = pairs.join(ra, on=[*keys, "IDpol"]).join(rb, on=[*keys, "IDpol"])
    diffs = pairs.withColumn("absdiff", F.abs(F.col("pred_a") - F.col("pred_b")))
    stats = with_ranks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("pred_a", "pred_b").alias("pearson"),
        F.corr("ra", "rb").alias("spearman"),
    )
    absd = diffs.groupBy(*keys).agg(F.avg("absdiff").alias("mean_abs_diff"), F.max("absdiff").alias("max_abs_diff"))
    pct = exact_percentiles(diffs, keys, "absdiff", [0.5, 0.99], ["median_abs_diff", "p99_abs_diff"])
    return stats.join(absd, on=keys).join(pct, on=keys).select(
        *keys, "n", "pearson", "spearman", "mean_abs_diff", "median_abs_diff", "p99_abs_diff", "max_abs_diff"
    )


def rating_factor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and rating factor, the centred moving averages of predicted and actual pure premium along the factor."""
    factors = Tables(spark, data_dir).policy.select(
        "IDpol", *[F.col(c).cast("double") for c in ("BonusMalus", "DrivAge", "VehPower")], F.log1p("Density").alias("log_density"))
    scored = scored_predictions(spark, data_dir).where(_valid()).select("IDpol", "model", "pred", "y").join(factors, "IDpol")
    names = factors.columns[1:]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    long = scored.selectExpr("model", "IDpol", "pred", "y", f"stack({len(names)}, {stack}) as (factor, value)")
    out = centred_means(long, ["model", "factor"], ["value", "IDpol"], {"pred": "pred_trend", "y": "actual_trend"})
    return out.select("model", "factor", "IDpol", "value", "pred_trend", "actual_trend")


def pricing_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, fold) scores of stored out-of-fold predictions, plus a mean / population-std row per model."""
    folds = cv_fold_assignment(spark, data_dir).select("IDpol", "fold")
    valid = scored_predictions(spark, data_dir).where(_valid()).join(folds, on="IDpol", how="inner")
    per_fold = pricing_scores(valid, ["model", "fold"])
    metrics = ["tweedie_dev_1_5", "poisson_dev", "gini", "rmse", "mae"]
    summary = per_fold.groupBy("model").agg(
        F.sum("n").alias("n"),
        *[F.avg(m).alias(m) for m in metrics],
        F.stddev_pop("tweedie_dev_1_5").alias("tweedie_dev_1_5_std"),
        F.stddev_pop("gini").alias("gini_std"),
    ).withColumn("fold", F.lit(None).cast("int"))
    per_fold = per_fold.withColumn("tweedie_dev_1_5_std", F.lit(None).cast("double")).withColumn(
        "gini_std", F.lit(None).cast("double")
    )
    cols = ["model", "fold", "n", *metrics, "tweedie_dev_1_5_std", "gini_std"]
    return per_fold.select(*cols).unionByName(summary.select(*cols))


# Reference SQL (DuckDB; raw tables as views) for the jobs above.
_S = f"""WITH targets AS ({POLICY_TARGETS_SQL}),
scored AS (SELECT p.IDpol, p.model, p.pred, t.pure_premium AS y, t.Exposure AS w, t.claim_flag, t.ClaimAmount_total
           FROM policy_prediction p JOIN targets t USING (IDpol)),
valid AS (SELECT * FROM scored WHERE pred IS NOT NULL AND NOT isnan(pred) AND isfinite(pred) AND pred > 0)"""

_TW = "2 * ((CASE WHEN y = 0 THEN 0 ELSE pow(y, 0.5) / ((-0.5) * 0.5) END) - y * pow({mu}, -0.5) / (-0.5) + pow({mu}, 0.5) / 0.5)"
_PO = "2 * ((CASE WHEN y = 0 THEN 0 ELSE y * ln(y / {mu}) END) - (y - {mu}))"


def _gini_sql(keys: str) -> str:
    return f"""
gm AS (SELECT {keys}, y, row_number() OVER (PARTITION BY {keys} ORDER BY pred DESC, IDpol) AS r FROM valid),
gp AS (SELECT {keys}, y, row_number() OVER (PARTITION BY {keys} ORDER BY y DESC, IDpol) AS r FROM valid),
gms AS (SELECT {keys}, CASE WHEN sum(y) <> 0 THEN 2 * ((count(*) + 1) * sum(y) - sum(y * r)) / (count(*) * sum(y)) - 1 END AS g FROM gm GROUP BY ALL),
gps AS (SELECT {keys}, CASE WHEN sum(y) <> 0 THEN 2 * ((count(*) + 1) * sum(y) - sum(y * r)) / (count(*) * sum(y)) - 1 END AS g FROM gp GROUP BY ALL),
gini AS (SELECT {keys}, CASE WHEN gps.g IS NULL OR gps.g = 0 THEN 0 ELSE gms.g / gps.g END AS gini FROM gms JOIN gps USING ({keys}))"""


PRICING_METRIC_BUNDLE_SQL = _S + "," + _gini_sql("model") + f""",
ex AS (SELECT model, count(*) FILTER (WHERE NOT (pred IS NOT NULL AND NOT isnan(pred) AND isfinite(pred) AND pred > 0)) AS n_excluded FROM scored GROUP BY model),
m AS (SELECT model, count(*) AS n,
        sum(w * {_TW.format(mu='pred')}) / sum(w) AS tweedie_dev_1_5,
        sum(w * {_PO.format(mu='pred')}) / sum(w) AS poisson_dev,
        sqrt(sum(w * (pred - y) * (pred - y)) / sum(w)) AS rmse,
        sum(w * abs(pred - y)) / sum(w) AS mae
      FROM valid GROUP BY model)
SELECT ex.model, coalesce(m.n, 0) AS n, ex.n_excluded, tweedie_dev_1_5, poisson_dev, rmse, mae, gini
FROM ex LEFT JOIN m USING (model) LEFT JOIN gini USING (model)
"""

AUC_GINI_BY_MODEL_SQL = _S + """,
s AS (SELECT model, pred, claim_flag FROM scored WHERE pred IS NOT NULL AND NOT isnan(pred)),
r AS (SELECT *, rank() OVER (PARTITION BY model ORDER BY pred) + (count(*) OVER (PARTITION BY model, pred) - 1) / 2.0 AS ar FROM s),
a AS (SELECT model, sum(claim_flag) AS n_pos, count(*) - sum(claim_flag) AS n_neg, sum(ar * claim_flag) AS rs FROM r GROUP BY model)
SELECT model, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN 2 * (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) - 1 ELSE 0 END AS gini_auc
FROM a
"""

_BINS = _S + """,
f AS (SELECT * FROM scored WHERE pred IS NOT NULL AND isfinite(pred)),
b AS (SELECT *, ntile({bins}) OVER (PARTITION BY model ORDER BY pred, IDpol) AS bin FROM f)
SELECT model, bin::INT AS bin, count(*) AS n, avg(pred) AS mean_pred, avg(y) AS mean_actual{extra}
FROM b GROUP BY model, bin
"""
CALIBRATION_DECILES_SQL = _BINS.format(bins=10, extra=", sum(ClaimAmount_total) / sum(w) AS actual_rate")
RANK_LIFT_CURVE_SQL = _BINS.format(bins=50, extra="")

LOSS_CONCENTRATION_SQL = _S + """,
f AS (SELECT * FROM scored WHERE pred IS NOT NULL AND isfinite(pred)),
r AS (SELECT *, count(*) OVER (PARTITION BY model) AS n,
        row_number() OVER (PARTITION BY model ORDER BY pred DESC, IDpol) AS rm,
        row_number() OVER (PARTITION BY model ORDER BY ClaimAmount_total DESC, IDpol) AS rp FROM f)
SELECT model, n, CASE WHEN sum(ClaimAmount_total) <> 0 THEN sum(ClaimAmount_total) FILTER (WHERE rm <= floor(0.1 * n)) / sum(ClaimAmount_total) END AS top10_share,
  CASE WHEN sum(ClaimAmount_total) <> 0 THEN sum(ClaimAmount_total) FILTER (WHERE rp <= floor(0.1 * n)) / sum(ClaimAmount_total) END AS perfect_share
FROM r GROUP BY model, n
"""

MEAN_RESCALE_RECALIBRATION_SQL = _S + f""",
fct AS (SELECT model, sum(w * y) / sum(w * pred) AS factor FROM valid GROUP BY model),
j AS (SELECT v.*, factor, factor * pred AS mu2 FROM valid v JOIN fct USING (model))
SELECT model, factor, sum(w * {_TW.format(mu='pred')}) / sum(w) AS dev_before,
       sum(w * {_TW.format(mu='mu2')}) / sum(w) AS dev_after
FROM j GROUP BY model, factor
"""

BOOK_VALUE_BY_MODEL_SQL = _S + """,
b AS (SELECT model, count(*) AS n, sum(pred * w) AS total_premium, sum(y * w) AS total_losses FROM valid GROUP BY model)
SELECT model, n, total_premium, total_losses,
  CASE WHEN total_premium <> 0 THEN total_losses / total_premium END AS loss_ratio,
  total_premium - total_losses AS profit,
  row_number() OVER (ORDER BY total_premium - total_losses DESC, model)::INT AS rank
FROM b
"""

PREDICTION_PROFILE_SQL = """
SELECT model, count(*) AS n, count(*) FILTER (WHERE pred IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(pred)) AS n_nan,
  count(*) FILTER (WHERE NOT isnan(pred) AND isinf(pred)) AS n_inf,
  count(*) FILTER (WHERE isfinite(pred) AND pred <= 0) AS n_nonpos,
  count(*) FILTER (WHERE isfinite(pred) AND pred <= 1e-8) AS n_tiny,
  min(pred) FILTER (WHERE isfinite(pred)) AS min,
  quantile_cont(pred, 0.5) FILTER (WHERE isfinite(pred)) AS p50,
  quantile_cont(pred, 0.9) FILTER (WHERE isfinite(pred)) AS p90,
  quantile_cont(pred, 0.99) FILTER (WHERE isfinite(pred)) AS p99,
  quantile_cont(pred, 0.999) FILTER (WHERE isfinite(pred)) AS p999,
  max(pred) FILTER (WHERE isfinite(pred)) AS max,
  avg(pred) FILTER (WHERE isfinite(pred)) AS mean
FROM policy_prediction GROUP BY model
"""

_PAIRS = _S + """,
pa AS (SELECT a.IDpol, a.model AS model_a, b.model AS model_b, a.pred AS pred_a, b.pred AS pred_b, a.y, a.w
       FROM valid a JOIN valid b ON a.IDpol = b.IDpol AND a.model <> b.model),
rows AS (SELECT *, pred_a * w AS premium_a, pred_b * w AS premium_b, y * w AS loss,
         CASE WHEN pred_a * w < pred_b * w THEN 'a' ELSE 'b' END AS side FROM pa)"""

_MEASURES = """
present AS (SELECT {keys}, count(*) AS _rows FROM {src} GROUP BY ALL),
sk AS (SELECT present.*, s.side FROM present, (VALUES ('a'), ('b')) s(side)),
won AS (SELECT {keys}, side, count(*) AS n, sum(CASE WHEN side = 'a' THEN premium_a ELSE premium_b END) AS prem, sum(loss) AS los
        FROM {src} GROUP BY ALL),
full_ AS (SELECT sk.*, coalesce(won.n, 0) AS n_policies, coalesce(prem, 0) AS total_premium, coalesce(los, 0) AS total_losses
          FROM sk LEFT JOIN won USING ({keys}, side))
SELECT {keys}, side, n_policies, n_policies / _rows AS pct_policies, total_premium, total_losses,
  CASE WHEN total_premium <> 0 THEN total_losses / total_premium END AS loss_ratio,
  total_premium - total_losses AS profit, CASE WHEN n_policies > 0 THEN total_losses / n_policies END AS avg_actual_risk
FROM full_
"""

PREMIUM_AUCTION_SQL = _PAIRS + "," + _MEASURES.format(keys="model_a, model_b", src="rows")

AUCTION_MATRIX_SQL = f"WITH au AS ({PREMIUM_AUCTION_SQL})" + """
SELECT model_a AS row_model, model_b AS col_model,
  max(profit) FILTER (WHERE side = 'a') - max(profit) FILTER (WHERE side = 'b') AS profit_diff,
  max(pct_policies) FILTER (WHERE side = 'a') AS share
FROM au GROUP BY ALL
"""

_EDGES = """
edges_{v} AS (SELECT model_a, model_b, list_sort(list_distinct([{qs}])) AS e FROM {src} GROUP BY ALL),
binned_{v} AS (SELECT s.*, (len(list_filter(e[2:], lambda x: x < s.{v})) + 1)::INT AS {name}
             FROM {src} s JOIN edges_{v} USING (model_a, model_b))"""


def _edges_sql(src: str, v: str, name: str) -> str:
    qs = ", ".join(f"quantile_cont({v}, {i / 10})" for i in range(11))
    return _EDGES.format(src=src, v=v, name=name, qs=qs)


AUCTION_BY_RISK_DECILE_SQL = _PAIRS + "," + _edges_sql("rows", "pred_a", "decile") + "," + _MEASURES.format(
    keys="model_a, model_b, decile", src="binned_pred_a"
)

DOUBLE_LIFT_SQL = _PAIRS + ", rr AS (SELECT *, pred_a / pred_b AS ratio FROM rows)," + _edges_sql("rr", "ratio", "bin") + """
SELECT model_a, model_b, bin, count(*) AS n, sum(w) AS exposure, sum(w * y) / sum(w) AS actual,
       sum(w * pred_a) / sum(w) AS mean_a, sum(w * pred_b) / sum(w) AS mean_b
FROM binned_ratio GROUP BY ALL
"""

PREDICTION_AGREEMENT_SQL = """WITH
fin AS (SELECT * FROM policy_prediction WHERE pred IS NOT NULL AND isfinite(pred)),
pa AS (SELECT a.IDpol, a.model AS model_a, b.model AS model_b, a.pred AS pred_a, b.pred AS pred_b
       FROM fin a JOIN fin b ON a.IDpol = b.IDpol AND a.model < b.model),
r AS (SELECT *, rank() OVER (PARTITION BY model_a, model_b ORDER BY pred_a) + (count(*) OVER (PARTITION BY model_a, model_b, pred_a) - 1) / 2.0 AS ra,
              rank() OVER (PARTITION BY model_a, model_b ORDER BY pred_b) + (count(*) OVER (PARTITION BY model_a, model_b, pred_b) - 1) / 2.0 AS rb,
              abs(pred_a - pred_b) AS d FROM pa)
SELECT model_a, model_b, count(*) AS n, corr(pred_a, pred_b) AS pearson, corr(ra, rb) AS spearman,
  avg(d) AS mean_abs_diff, quantile_cont(d, 0.5) AS median_abs_diff, quantile_cont(d, 0.99) AS p99_abs_diff, max(d) AS max_abs_diff
FROM r GROUP BY ALL
"""
