"""Diagnostics of a long holdout spread over several tasks, and the rows that history reports keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS
from netpulse.operators import targets


@pytest.fixture(scope="module")
def residuals(spark):
    draw = np.random.default_rng(9)
    sizes = {"long": 500, "edge": 40, "odd": 41, "two": 2, "one": 1}
    rows = [(site, "AP", "upload", "latency", i + 1, float(x)) for site, n in sizes.items() for i, x in enumerate(np.cumsum(draw.normal(size=n)))]
    rows += [(None, "AP", "upload", "latency", i + 1, 3.0) for i in range(90)]
    return spark.createDataFrame(rows, ", ".join(f"{k} string" for k in METRIC_KEYS) + ", step int, residual double").repartition(5)


def test_recent_history_keeps_the_last_rows(residuals):
    rows = residuals.select(*METRIC_KEYS, F.col("step").alias("pos"), F.lit(None).cast("timestamp_ntz").alias("ts"), F.col("residual").alias("value"))
    got = targets.recent_history(rows, 3)
    assert sorted((r.pos, r["rank"]) for r in got.where("site_code = 'long'").collect()) == [(498, 3), (499, 2), (500, 1)]
    assert got.where("site_code = 'one'").count() == 1 and got.where("site_code = 'two'").count() == 2
