"""Cross-validation comparison jobs: reference SQL plus independent checks of the test statistics."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.plans import cv_scores as cv
from tests.oracle import assert_same, duck

CASES = [
    (cv.fold_metric_summary, cv.FOLD_METRIC_SUMMARY_SQL, ["experiment", "model", "feature_set", "metric"], None),
    (cv.model_leaderboard, cv.MODEL_LEADERBOARD_SQL, ["experiment", "metric", "rank"], None),
    (cv.feature_set_delta, cv.FEATURE_SET_DELTA_SQL, ["experiment", "model", "metric", "feature_set"], None),
    (cv.best_config_by_metric, cv.BEST_CONFIG_BY_METRIC_SQL, ["experiment", "metric", "model", "feature_set"], None),
    (cv.metric_rank_disagreement, cv.METRIC_RANK_DISAGREEMENT_SQL, ["experiment", "model", "feature_set"], None),
    (cv.cv_run_audit, cv.CV_RUN_AUDIT_SQL, ["experiment", "model", "feature_set"], None),
    (cv.paired_fold_comparison, cv.PAIRED_FOLD_COMPARISON_SQL, cv.PAIR, "t_pvalue"),
    (cv.reference_model_comparison, cv.REFERENCE_MODEL_COMPARISON_SQL, ["experiment", "model", "feature_set"], "t_pvalue"),
]


@pytest.mark.parametrize("job,sql,key,skip", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key, skip):
    got = job(spark, data_dir)
    cols = [c for c in got.columns if c != skip]
    assert_same(got, duck(data_dir), sql, key, columns=cols)


@pytest.mark.parametrize("job,sql,key,skip", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, key, skip):
    got = job(spark, odd_dir)
    cols = [c for c in got.columns if c != skip]
    assert_same(got, duck(odd_dir), sql, key, columns=cols)


def _t_sf_two_sided(t: float, v: int) -> float:
    """Two-sided tail of Student's t by Simpson integration of the density (independent of the series)."""
    c = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2))
    a, b, n = 0.0, abs(t), 20000
    h = (b - a) / n
    f = [c * (1 + (a + i * h) ** 2 / v) ** (-(v + 1) / 2) for i in range(n + 1)]
    area = h / 3 * (f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2]))
    return 1 - 2 * area


def test_t_pvalues(spark, data_dir):
    rows = cv.paired_fold_comparison(spark, data_dir).where(F.col("t_stat").isNotNull()).limit(60).collect()
    assert rows
    for r in rows:
        assert abs(r.t_pvalue - _t_sf_two_sided(r.t_stat, r.n - 1)) < 1e-6


def test_student_t_series_for_many_degrees(spark):
    from ratecraft.functions.stats import student_t_two_sided_p

    cases = [(t, v) for t in (0.3, 1.0, 2.5, 7.0) for v in (1, 2, 3, 4, 7, 10, 25)]
    df = spark.createDataFrame(cases, "t double, v int")
    got = df.select("t", "v", student_t_two_sided_p("t", "v").alias("p")).collect()
    for r in got:
        assert abs(r.p - _t_sf_two_sided(r.t, r.v)) < 1e-6


def _exact_wilcoxon(d):
    d = [x for x in d if x != 0]
    m = len(d)
    if m == 0:
        return 0, None, None
    a = np.abs(d)
    order = sorted(range(m), key=lambda i: a[i])
    ranks = [0.0] * m
    i = 0
    while i < m:
        j = i
        while j + 1 < m and a[order[j + 1]] == a[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    wp = sum(r for r, x in zip(ranks, d) if x > 0)
    wn = sum(r for r, x in zip(ranks, d) if x < 0)
    w = min(wp, wn)
    total = wp + wn
    hits = 0
    for signs in itertools.product([0, 1], repeat=m):
        s = sum(r for r, b in zip(ranks, signs) if b)
        if min(s, total - s) <= w + 1e-9:
            hits += 1
    return m, w, min(1.0, hits / 2**m)


def test_wilcoxon_exact(spark, data_dir):
    pairs = cv.paired_folds(spark, data_dir).toPandas()
    got = {tuple(r[k] for k in cv.PAIR): r for r in cv.wilcoxon_fold_test(spark, data_dir).collect()}
    checked = 0
    for key, grp in pairs.groupby(cv.PAIR):
        if len(grp) < 2:
            assert key not in got
            continue
        m, w, p = _exact_wilcoxon(list(grp.sort_values("fold").d))
        r = got[key]
        assert r.m == m
        if m == 0:
            assert r.w_stat is None and r.w_pvalue is None
        else:
            assert abs(r.w_stat - w) < 1e-9 and abs(r.w_pvalue - p) < 1e-12
        checked += 1
    assert checked > 100


def test_signed_rank_normal_branch(spark):
    from ratecraft.operators.signed_rank import signed_rank_test

    rng = np.random.default_rng(0)
    d = np.round(rng.normal(0.3, 1.0, 40), 1)  # rounding creates ties
    df = spark.createDataFrame([(1, i, float(x)) for i, x in enumerate(d)], "g int, i int, d double")
    r = signed_rank_test(df, ["g"], "d", ["i"]).first()
    nz = d[d != 0]
    m = len(nz)
    a = np.abs(nz)
    ranks = np.array([np.mean(np.where(np.sort(a) == v)[0] + 1) for v in a])
    w = min(ranks[nz > 0].sum(), ranks[nz < 0].sum())
    _, counts = np.unique(a, return_counts=True)
    var = m * (m + 1) * (2 * m + 1) / 24 - (counts**3 - counts).sum() / 48
    z = (w - m * (m + 1) / 4) / math.sqrt(var)
    p = math.erfc(abs(z) / math.sqrt(2))
    assert r.m == m and abs(r.w_stat - w) < 1e-9 and abs(r.p_value - p) < 1e-6


def test_bootstrap_within_exact_distribution(spark, data_dir):
    pairs = cv.paired_folds(spark, data_dir).toPandas()
    got = cv.bootstrap_difference_ci(spark, data_dir).toPandas()
    assert len(got) > 100
    sample = got.sample(25, random_state=1)
    for _, r in sample.iterrows():
        key = tuple(r[k] for k in cv.PAIR)
        d = pairs.set_index(cv.PAIR).loc[[key]].d.to_numpy()
        n = len(d)
        means = np.sort([np.mean(d[list(idx)]) for idx in itertools.product(range(n), repeat=n)])
        assert abs(r.mean_diff - d.mean()) < 1e-9
        lo = np.percentile(means, [1.5, 3.5])
        hi = np.percentile(means, [96.5, 98.5])
        assert lo[0] - 1e-9 <= r.ci_low <= lo[1] + 1e-9
        assert hi[0] - 1e-9 <= r.ci_high <= hi[1] + 1e-9
