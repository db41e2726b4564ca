"""Partial dependence grids and permutation importance, including the distributed permutation itself."""

from __future__ import annotations

import numpy as np
import pytest

from ratecraft.plans import pricing_inspection as pi
from ratecraft.plans import pricing_splits as ps
from ratecraft.plans.pricing_features import ACTUARIAL_FEATURES, build_features


def test_partial_dependence_grid_and_shape(spark, data_dir):
    got = pi.partial_dependence(spark, data_dir).toPandas()
    assert list(got.columns) == ["model", "feature_set", "feature", "grid_index", "grid_value", "mean_pred", "n_rows"]
    policies = ps.split_policies(spark, data_dir)
    dev = policies.where("split = 'dev'")
    feats, names = build_features("actuarial", dev, dev)
    values = feats.toPandas()
    assert set(got.feature) == set(names) == set(ACTUARIAL_FEATURES)
    assert (got.n_rows == len(values)).all()
    for name, curve in got.groupby("feature"):
        curve = curve.sort_values("grid_index")
        assert list(curve.grid_index) == list(range(30))
        col = values[name].dropna().to_numpy()
        lo, hi = np.percentile(col, [5, 95])
        assert curve.grid_value.iloc[0] == pytest.approx(lo, abs=1e-9)
        assert curve.grid_value.iloc[-1] == pytest.approx(hi, abs=1e-9)
        assert np.allclose(np.diff(curve.grid_value), (hi - lo) / 29)
        # a log-link GLM is monotone in each feature, whichever way the coefficient points
        d = np.diff(curve.mean_pred.to_numpy())
        assert (d >= -1e-9).all() or (d <= 1e-9).all(), name
        assert (curve.mean_pred > 0).all()


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_permute_column_is_a_bijection(spark, rows_per_bucket):
    # made-up rows with nulls and repeated values in the permuted column
    rows = [(i, (i * 37) % 11 if i % 5 else None, float(i)) for i in range(1, 201)]
    df = spark.createDataFrame(rows, "id bigint, v int, keep double")
    out = pi.permute_column(df, "id", "v", seed=3, rows_per_bucket=rows_per_bucket).toPandas().set_index("id").sort_index()
    src = df.toPandas().set_index("id").sort_index()
    assert list(out.index) == list(src.index)
    assert (out.keep == src.keep).all()
    assert sorted(out.v.fillna(-1)) == sorted(src.v.fillna(-1))
    assert (out.v.fillna(-1) != src.v.fillna(-1)).sum() > 100
    again = pi.permute_column(df, "id", "v", seed=3, rows_per_bucket=rows_per_bucket).toPandas().set_index("id").sort_index()
    assert (again.v.fillna(-1) == out.v.fillna(-1)).all()


def test_permutation_importance_ranks_every_feature(spark, data_dir):
    got = pi.permutation_importance(spark, data_dir, repeats=2).toPandas()
    assert set(got.feature) == set(ACTUARIAL_FEATURES)
    assert sorted(got["rank"]) == list(range(1, len(ACTUARIAL_FEATURES) + 1))
    assert (got.repeats == 2).all()
    assert got.base_deviance.nunique() == 1
    ordered = got.sort_values("rank")
    assert (np.diff(ordered.importance.to_numpy()) <= 1e-12).all()
    assert np.allclose(got.importance, got.permuted_deviance - got.base_deviance)
