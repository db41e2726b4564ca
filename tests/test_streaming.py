"""The streaming validator reports the same checks as the batch validator and resumes without repeats."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ratecraft.plans.forecast_eval import forecast_artifact_validation
from ratecraft.sources.tables import Tables
from ratecraft.streaming.forecast_watch import watch_forecast_deliveries

CHECKS = ["n_rows", "n_origins", "n_series", "expected_rows", "n_null_pred", "n_negative_pred", "min_h", "max_h",
          "n_bad_date", "n_crossing", "n_repeated", "passed"]


def test_stream_matches_batch_and_resumes(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="forecast-watch-")
    landing, report, ckpt = (os.path.join(root, p) for p in ("landing", "report", "ckpt"))
    forecasts = Tables(spark, odd_dir).demand_forecast
    sets = sorted(r[0] for r in forecasts.select("feature_set").distinct().collect())
    first, rest = sets[:1], sets[1:]
    forecasts.where(F.col("feature_set").isin(first)).write.parquet(os.path.join(landing, "drop1"))

    q = watch_forecast_deliveries(spark, landing + "/*", report, checkpoint_dir=ckpt, available_now=True)
    q.awaitTermination(300)
    forecasts.where(F.col("feature_set").isin(rest)).write.parquet(os.path.join(landing, "drop2"))
    q = watch_forecast_deliveries(spark, landing + "/*", report, checkpoint_dir=ckpt, available_now=True)
    q.awaitTermination(300)

    got = spark.read.parquet(report)
    assert got.count() == len(sets)
    assert got.select("batch_id").distinct().count() == (2 if rest else 1)
    want = forecast_artifact_validation(spark, odd_dir)
    assert got.select("feature_set", *CHECKS).exceptAll(want.select("feature_set", *CHECKS)).count() == 0
