"""Tabular lag frame, time splits, walk-forward folds and the core slice against brute-force pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecraft.plans import retail_profiles as rp
from tests.oracle import duck


def test_core_slice(spark, data_dir):
    got = rp.core_slice_selection(spark, data_dir).toPandas()
    nz = duck(data_dir).execute(
        "SELECT store_nbr, family, count(DISTINCT date) AS nz FROM (SELECT DISTINCT * FROM store_sales) "
        "WHERE sales > 0 GROUP BY ALL").df()
    threshold = 365 if (nz.nz >= 365).sum() >= 100 else 180
    eligible = nz[nz.nz >= threshold]
    assert (got.threshold == threshold).all()
    assert len(got) == min(100, len(eligible))
    assert got.merge(eligible, on=["store_nbr", "family"]).shape[0] == len(got)
    counts = got.family.value_counts()
    avail = eligible.family.value_counts()
    for f1 in avail.index:
        for f2 in avail.index:
            c1, c2 = counts.get(f1, 0), counts.get(f2, 0)
            if c1 - c2 > 1:
                assert c2 == avail[f2]
