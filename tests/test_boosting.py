"""Boosted trees: the cuts they find, the passes they take, and when they stop."""

from __future__ import annotations

import numpy as np
import pytest
from ratecraft.operators.boosting import BINS, cut_points


def squared(y, w, score):
    return w * (score - y), w


def test_cut_points_share_the_weight():
    np.testing.assert_allclose(cut_points(np.array([3.0, 1.0, 1.0, 2.0]), np.ones(4)), [1.5, 2.5])
    values = np.random.default_rng(1).normal(size=5000)
    cuts = cut_points(values, np.ones(5000))
    counts = np.bincount(np.searchsorted(cuts, values))
    assert len(cuts) == BINS - 1 and counts.min() > 150 and counts.max() < 163
    assert len(cut_points(np.zeros(9), np.ones(9))) == 0
