"""The model jobs end to end on the smallest generated tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, REGRESSORS
from netpulse.plans import forecasting
from netpulse.plans import forecast_jobs as jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_every_series_metric_is_forecast_or_has_an_error(spark, base):
    fm = jobs.forecast_metrics(spark, base)
    phases = fm.groupBy(*METRIC_KEYS).agg(F.collect_set("phase").alias("p")).collect()
    targets = jobs.stationarity_test(spark, base).count()
    assert len(phases) == targets
    for r in phases:
        assert set(r.p) in ({"error"}, {"holdout", "future"})
    fut = fm.where("phase = 'future'").groupBy(*METRIC_KEYS).count().collect()
    assert all(r["count"] == 6 for r in fut)
    assert fm.where("phase <> 'error' and (score is null or score < 0 or score > 100)").count() == 0


def test_many_series_metrics_are_tested_in_one_task(spark):
    rows = spark.range(1200).selectExpr(
        "concat('S', id % 40) AS site_code", "'AP-01' AS probe_code", "'upload' AS direction", "'latency' AS metric",
        "id DIV 40 + 1 AS pos", "true AS is_train", "double(hash(id) % 100) AS scaled", *[f"0D AS {c}" for c in REGRESSORS],
    )
    tested = forecasting.run_search(spark, rows, stages=("adf",))
    assert tested.select(F.spark_partition_id()).distinct().count() == 1
    assert tested.where("kind = 'adf' AND n = 30").count() == 40


def test_selected_model_has_least_aic(spark, base):
    cands = jobs.score_candidates(spark, base)
    best = jobs.select_best_model(spark, base).where("error is null")
    least = cands.where("aic is not null and not isnan(aic)").groupBy(*METRIC_KEYS).agg(F.min("aic").alias("least"))
    joined = best.join(least, METRIC_KEYS)
    assert joined.count() == best.count()
    assert joined.where(F.abs(F.col("aic") - F.col("least")) > 1e-9).count() == 0
