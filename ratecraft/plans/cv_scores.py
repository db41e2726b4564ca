"""Comparing cross-validation runs from their per-fold scores.

The score table is long: one row per (experiment, model, feature_set, fold,
metric). Identical repeated rows are counted once and null values are
skipped. A configuration (config) is (model, feature_set) within an
experiment. Pairwise jobs pair every two configs of an experiment on their
common folds; the set of configs per experiment is small configuration
data, and the pairs are the requested output.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import seeded_uniform_key
from ratecraft.functions.stats import student_t_two_sided_p
from ratecraft.operators.signed_rank import signed_rank_test
from ratecraft.sources.tables import Tables

CONFIG = ["experiment", "model", "feature_set"]
PAIR = ["experiment", "model_a", "feature_set_a", "model_b", "feature_set_b"]
METRICS = ["tweedie_dev_1.5", "poisson_dev", "gini", "rmse", "mae"]
HIGHER_IS_BETTER = {"gini"}
DEFAULT_METRIC = "tweedie_dev_1.5"
CATASTROPHIC_DEVIANCE = 1000.0
EXPECTED_FOLDS = 5
Z_95 = 1.96


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct score rows tagged with their config name ``model@experiment``."""
    scores = Tables(spark, data_dir).fold_score.distinct()
    return scores.withColumn("config_name", F.concat_ws("@", "model", "experiment"))


def _means(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_scores(spark, data_dir).groupBy(*CONFIG, "metric").agg(
        F.count("value").alias("n_folds"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_pop"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds, mean, population std, min and max per (config, metric)."""
    return _means(spark, data_dir).select(*CONFIG, "metric", "n_folds", "mean", "std_pop", "min", "max")


def paired_folds(spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Every two configs (a < b by model, then feature_set) of an experiment on their common non-null folds."""
    s = fold_scores(spark, data_dir).where((F.col("metric") == metric) & F.col("value").isNotNull())
    a = s.select("experiment", F.col("model").alias("model_a"), F.col("feature_set").alias("feature_set_a"),
                 "fold", F.col("value").alias("value_a"))
    b = s.select("experiment", F.col("model").alias("model_b"), F.col("feature_set").alias("feature_set_b"),
                 "fold", F.col("value").alias("value_b"))
    before = (F.col("model_a") < F.col("model_b")) | (
        (F.col("model_a") == F.col("model_b")) & (F.col("feature_set_a") < F.col("feature_set_b"))
    )
    return a.join(b, on=["experiment", "fold"]).where(before).withColumn("d", F.col("value_a") - F.col("value_b"))


def _paired_stats(pairs: DataFrame, keys: list[str]) -> DataFrame:
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value_a").alias("mean_a"),
        F.avg("value_b").alias("mean_b"),
        F.stddev_pop("value_a").alias("std_a"),
        F.stddev_pop("value_b").alias("std_b"),
        F.avg("d").alias("mean_diff"),
        F.stddev_samp("d").alias("_sd"),
        F.count_if(F.col("value_a") < F.col("value_b")).alias("a_wins"),
    ).where(F.col("n") >= 2)
    se = F.col("_sd") / F.sqrt(F.col("n"))
    t = F.when(F.col("_sd") != 0, F.col("mean_diff") / se)
    return g.select(
        *keys, "n", "mean_a", "mean_b", "std_a", "std_b", "mean_diff",
        (F.col("mean_diff") - F.lit(Z_95) * se).alias("ci_low"),
        (F.col("mean_diff") + F.lit(Z_95) * se).alias("ci_high"),
        t.alias("t_stat"),
        F.when(F.col("_sd") != 0, student_t_two_sided_p(t, F.col("n") - 1)).alias("t_pvalue"),
        "a_wins",
        F.when(F.col("mean_a") < F.col("mean_b"), F.lit("a")).otherwise(F.lit("b")).alias("better"),
    )


def paired_fold_comparison(spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Means, difference with a normal 95 % interval, paired t-test and fold wins for every config pair."""
    return _paired_stats(paired_folds(spark, data_dir, metric), PAIR)


def wilcoxon_fold_test(spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Wilcoxon signed-rank test of the paired fold differences of every config pair."""
    pairs = paired_folds(spark, data_dir, metric)
    keep = pairs.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    pairs = pairs.join(keep, on=PAIR, how="left_semi")
    out = signed_rank_test(pairs, PAIR, "d", ["fold"])
    return out.select(*PAIR, "m", F.when(F.col("m") > 0, F.col("w_stat")).alias("w_stat"),
                      F.when(F.col("m") > 0, F.col("p_value")).alias("w_pvalue"))


def bootstrap_difference_ci(
    spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC, resamples: int = 5000, seed: int = 42
) -> DataFrame:
    """Bootstrap percentile 95 % interval of the mean paired fold difference.

    A pair holds one difference per common fold, so its differences form a
    short array; each resample draws fold indexes from a seeded hash of (pair,
    resample, slot). Each pair then holds exactly ``resamples`` means, a group
    size set by the parameter rather than the data, so the exact ``percentile``
    aggregate (linear interpolation) cuts them at 2.5 % and 97.5 %.
    """
    pairs = paired_folds(spark, data_dir, metric)
    arrays = pairs.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("mean_diff"),
        F.array_sort(F.collect_list(F.struct("fold", "d"))).alias("_ds"),
    ).where(F.col("n") >= 2)
    draws = arrays.select(*PAIR, "n", "_ds", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("_b"))
    n = F.col("n")
    mean = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, slot: acc + F.element_at(
            F.col("_ds"),
            (F.pmod(seeded_uniform_key(seed, *PAIR, F.col("_b"), slot), n.cast("long")) + 1).cast("int"),
        )["d"],
    ) / n
    means = draws.select(*PAIR, mean.alias("_m"))
    ci = means.groupBy(*PAIR).agg(F.percentile("_m", [0.025, 0.975]).alias("_ci")).select(
        *PAIR, F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"))
    return arrays.select(*PAIR, "n", "mean_diff").join(ci, on=PAIR, how="left")


def reference_model_comparison(
    spark: SparkSession, data_dir: str, metric: str = DEFAULT_METRIC,
    reference_model: str = "GLM_Tweedie", reference_feature_set: str = "raw",
) -> DataFrame:
    """Every config against the reference config of its experiment, ordered by the challenger's mean."""
    s = fold_scores(spark, data_dir).where((F.col("metric") == metric) & F.col("value").isNotNull())
    ref = s.where((F.col("model") == reference_model) & (F.col("feature_set") == reference_feature_set)).select(
        "experiment", "fold", F.col("value").alias("value_b")
    )
    chal = s.where(~((F.col("model") == reference_model) & (F.col("feature_set") == reference_feature_set))).select(
        "experiment", "model", "feature_set", "fold", F.col("value").alias("value_a")
    )
    pairs = chal.join(ref, on=["experiment", "fold"]).withColumn("d", F.col("value_a") - F.col("value_b"))
    stats = _paired_stats(pairs, CONFIG)
    w = Window.partitionBy("experiment").orderBy("mean_a", "model", "feature_set")
    return stats.select(
        *CONFIG, "n", F.col("mean_a").alias("mean_challenger"), F.col("mean_b").alias("mean_reference"),
        "mean_diff", "ci_low", "ci_high", "t_pvalue", F.col("a_wins").alias("wins"),
        F.row_number().over(w).alias("order"),
    )


def _rank_column(metric: str) -> str:
    return "rank_" + metric.replace(".", "_")


def metric_rank_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per config: its rank on each metric (average ranks for ties, truncated) and the spread of those ranks."""
    means = _means(spark, data_dir).where(F.col("mean").isNotNull())
    key = F.when(F.col("metric").isin(*HIGHER_IS_BETTER), -F.col("mean")).otherwise(F.col("mean"))
    means = means.withColumn("_k", key)
    grp = Window.partitionBy("experiment", "metric")
    tie = Window.partitionBy("experiment", "metric", "_k")
    ranked = means.withColumn(
        "_rank",
        (F.rank().over(grp.orderBy("_k")) + (F.count(F.lit(1)).over(tie) - 1) / F.lit(2.0)).cast("int"),
    )
    wide = ranked.groupBy(*CONFIG).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("_rank"))).alias(_rank_column(m)) for m in METRICS],
        F.stddev_samp(F.when(F.col("metric").isin(*METRICS), F.col("_rank"))).alias("_sd"),
        (F.max(F.when(F.col("metric").isin(*METRICS), F.col("_rank")))
         - F.min(F.when(F.col("metric").isin(*METRICS), F.col("_rank")))).alias("rank_range"),
    )
    return wide.select(
        *CONFIG, *[_rank_column(m) for m in METRICS], F.round("_sd", 2).alias("rank_std"),
        F.col("rank_range").cast("int").alias("rank_range"),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configs ranked 1..N by mean fold score (ascending) within each experiment and metric."""
    means = _means(spark, data_dir).where(F.col("mean").isNotNull())
    w = Window.partitionBy("experiment", "metric").orderBy("mean", "model", "feature_set")
    return means.select(
        "experiment", "metric", F.row_number().over(w).alias("rank"), "model", "feature_set",
        "mean", "std_pop", "min", "max",
    )


def feature_set_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each feature set's mean score relative to the raw feature set, per model and metric."""
    means = _means(spark, data_dir).where(F.col("mean").isNotNull())
    raw = means.where(F.col("feature_set") == "raw").select(
        "experiment", "model", "metric", F.col("mean").alias("raw_mean")
    )
    other = means.where(F.col("feature_set") != "raw")
    j = other.join(raw, on=["experiment", "model", "metric"])
    delta = F.col("mean") - F.col("raw_mean")
    return j.select(
        "experiment", "model", "metric", "feature_set", "mean", "raw_mean", delta.alias("delta"),
        F.when(F.col("raw_mean") != 0, delta / F.col("raw_mean")).alias("rel_delta"),
    )


def best_config_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best config per experiment and metric and each config's mean scaled between worst (0) and best (1)."""
    means = _means(spark, data_dir).where(F.col("mean").isNotNull())
    key = F.when(F.col("metric").isin(*HIGHER_IS_BETTER), -F.col("mean")).otherwise(F.col("mean"))
    means = means.withColumn("_k", key)
    grp = Window.partitionBy("experiment", "metric")
    scored = means.withColumn("_best", F.min("_k").over(grp)).withColumn("_worst", F.max("_k").over(grp))
    score = F.when(F.col("_worst") == F.col("_best"), F.lit(1.0)).otherwise(
        (F.col("_worst") - F.col("_k")) / (F.col("_worst") - F.col("_best"))
    )
    first = F.row_number().over(grp.orderBy("_k", "model", "feature_set")) == 1
    return scored.select("experiment", "metric", "model", "feature_set", "mean", score.alias("score"),
                         first.alias("is_best"))


def cv_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incomplete, duplicated or catastrophic runs per config."""
    raw = Tables(spark, data_dir).fold_score
    per_row = raw.groupBy(*CONFIG, "fold", "metric", "value").agg(F.count(F.lit(1)).alias("_c"))
    audit = per_row.groupBy(*CONFIG).agg(
        F.sum("_c").alias("n_rows"),
        F.sum(F.col("_c") - 1).alias("n_repeated"),
        F.countDistinct("fold").alias("n_folds"),
        F.sum(F.when(F.col("value").isNull(), F.col("_c")).otherwise(0)).alias("n_null_values"),
        F.max(F.when(F.col("metric") == "tweedie_dev_1.5", F.col("value"))).alias("max_deviance"),
    )
    return audit.select(
        *CONFIG, F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_repeated").cast("bigint").alias("n_repeated"),
        "n_folds", F.col("n_null_values").cast("bigint").alias("n_null_values"), "max_deviance",
        (F.col("n_folds") < EXPECTED_FOLDS).alias("incomplete"),
        F.coalesce(F.col("max_deviance") >= CATASTROPHIC_DEVIANCE, F.lit(False)).alias("catastrophic"),
    )


# Reference SQL (DuckDB; raw tables as views).
_D = "WITH s AS (SELECT DISTINCT * FROM fold_score)"
_M = _D + """, means AS (SELECT experiment, model, feature_set, metric, count(value) AS n_folds, avg(value) AS mean,
  stddev_pop(value) AS std_pop, min(value) AS min, max(value) AS max FROM s GROUP BY ALL)"""

FOLD_METRIC_SUMMARY_SQL = _M + " SELECT * FROM means"

_P = _D + """, v AS (SELECT * FROM s WHERE metric = 'tweedie_dev_1.5' AND value IS NOT NULL),
pairs AS (SELECT a.experiment, a.model AS model_a, a.feature_set AS feature_set_a, b.model AS model_b,
  b.feature_set AS feature_set_b, a.fold, a.value AS value_a, b.value AS value_b, a.value - b.value AS d
  FROM v a JOIN v b ON a.experiment = b.experiment AND a.fold = b.fold
  AND (a.model < b.model OR (a.model = b.model AND a.feature_set < b.feature_set)))"""

PAIRED_FOLD_COMPARISON_SQL = _P + """,
g AS (SELECT experiment, model_a, feature_set_a, model_b, feature_set_b, count(*) AS n, avg(value_a) AS mean_a,
  avg(value_b) AS mean_b, stddev_pop(value_a) AS std_a, stddev_pop(value_b) AS std_b, avg(d) AS mean_diff,
  stddev_samp(d) AS sd, count(*) FILTER (WHERE value_a < value_b) AS a_wins FROM pairs GROUP BY ALL HAVING count(*) >= 2)
SELECT experiment, model_a, feature_set_a, model_b, feature_set_b, n, mean_a, mean_b, std_a, std_b, mean_diff,
  mean_diff - 1.96 * sd / sqrt(n) AS ci_low, mean_diff + 1.96 * sd / sqrt(n) AS ci_high,
  CASE WHEN sd <> 0 THEN mean_diff / (sd / sqrt(n)) END AS t_stat, a_wins,
  CASE WHEN mean_a < mean_b THEN 'a' ELSE 'b' END AS better
FROM g
"""

MODEL_LEADERBOARD_SQL = _M + """
SELECT experiment, metric, row_number() OVER (PARTITION BY experiment, metric ORDER BY mean, model, feature_set)::INT AS rank,
  model, feature_set, mean, std_pop, min, max FROM means WHERE mean IS NOT NULL
"""

FEATURE_SET_DELTA_SQL = _M + """
SELECT o.experiment, o.model, o.metric, o.feature_set, o.mean, r.mean AS raw_mean, o.mean - r.mean AS delta,
  CASE WHEN r.mean <> 0 THEN (o.mean - r.mean) / r.mean END AS rel_delta
FROM means o JOIN means r ON o.experiment = r.experiment AND o.model = r.model AND o.metric = r.metric
WHERE r.feature_set = 'raw' AND o.feature_set <> 'raw' AND o.mean IS NOT NULL AND r.mean IS NOT NULL
"""

BEST_CONFIG_BY_METRIC_SQL = _M + """,
k AS (SELECT *, CASE WHEN metric = 'gini' THEN -mean ELSE mean END AS k FROM means WHERE mean IS NOT NULL),
b AS (SELECT *, min(k) OVER (PARTITION BY experiment, metric) AS best, max(k) OVER (PARTITION BY experiment, metric) AS worst,
  row_number() OVER (PARTITION BY experiment, metric ORDER BY k, model, feature_set) AS o FROM k)
SELECT experiment, metric, model, feature_set, mean,
  CASE WHEN worst = best THEN 1.0 ELSE (worst - k) / (worst - best) END AS score, o = 1 AS is_best FROM b
"""

METRIC_RANK_DISAGREEMENT_SQL = _M + """,
k AS (SELECT *, CASE WHEN metric = 'gini' THEN -mean ELSE mean END AS k FROM means WHERE mean IS NOT NULL),
r AS (SELECT *, trunc(rank() OVER (PARTITION BY experiment, metric ORDER BY k)
        + (count(*) OVER (PARTITION BY experiment, metric, k) - 1) / 2.0)::INT AS rk FROM k)
SELECT experiment, model, feature_set,
  max(rk) FILTER (WHERE metric = 'tweedie_dev_1.5') AS rank_tweedie_dev_1_5,
  max(rk) FILTER (WHERE metric = 'poisson_dev') AS rank_poisson_dev,
  max(rk) FILTER (WHERE metric = 'gini') AS rank_gini,
  max(rk) FILTER (WHERE metric = 'rmse') AS rank_rmse,
  max(rk) FILTER (WHERE metric = 'mae') AS rank_mae,
  round(stddev_samp(rk) FILTER (WHERE metric IN ('tweedie_dev_1.5','poisson_dev','gini','rmse','mae')), 2) AS rank_std,
  (max(rk) FILTER (WHERE metric IN ('tweedie_dev_1.5','poisson_dev','gini','rmse','mae'))
   - min(rk) FILTER (WHERE metric IN ('tweedie_dev_1.5','poisson_dev','gini','rmse','mae')))::INT AS rank_range
FROM r GROUP BY ALL
"""

CV_RUN_AUDIT_SQL = """
WITH c AS (SELECT experiment, model, feature_set, fold, metric, value, count(*) AS c FROM fold_score GROUP BY ALL)
SELECT experiment, model, feature_set, sum(c)::BIGINT AS n_rows, sum(c - 1)::BIGINT AS n_repeated,
  count(DISTINCT fold) AS n_folds, coalesce(sum(c) FILTER (WHERE value IS NULL), 0)::BIGINT AS n_null_values,
  max(value) FILTER (WHERE metric = 'tweedie_dev_1.5') AS max_deviance,
  count(DISTINCT fold) < 5 AS incomplete,
  coalesce(max(value) FILTER (WHERE metric = 'tweedie_dev_1.5') >= 1000, false) AS catastrophic
FROM c GROUP BY ALL
"""

REFERENCE_MODEL_COMPARISON_SQL = _D + """, v AS (SELECT * FROM s WHERE metric = 'tweedie_dev_1.5' AND value IS NOT NULL),
pairs AS (SELECT a.experiment, a.model, a.feature_set, a.value AS value_a, b.value AS value_b, a.value - b.value AS d
  FROM v a JOIN v b ON a.experiment = b.experiment AND a.fold = b.fold
  WHERE b.model = 'GLM_Tweedie' AND b.feature_set = 'raw' AND NOT (a.model = 'GLM_Tweedie' AND a.feature_set = 'raw')),
g AS (SELECT experiment, model, feature_set, count(*) AS n, avg(value_a) AS mean_challenger, avg(value_b) AS mean_reference,
  avg(d) AS mean_diff, stddev_samp(d) AS sd, count(*) FILTER (WHERE value_a < value_b) AS wins
  FROM pairs GROUP BY ALL HAVING count(*) >= 2)
SELECT experiment, model, feature_set, n, mean_challenger, mean_reference, mean_diff,
  mean_diff - 1.96 * sd / sqrt(n) AS ci_low, mean_diff + 1.96 * sd / sqrt(n) AS ci_high, wins,
  row_number() OVER (PARTITION BY experiment ORDER BY mean_challenger, model, feature_set)::INT AS "order"
FROM g
"""
