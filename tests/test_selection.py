"""Percentiles found in passes equal those taken from whole groups."""

import os

import pytest
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS
from netpulse.operators import outliers, selection
from netpulse.plans import stages

SHARES = (0.0, 0.05, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("ranges, sent", [(20, 100_000), (1024, 0)])
def test_percentiles_equal_sparks_own(spark, monkeypatch, ranges, sent):
    monkeypatch.setattr(selection, "RANGES", ranges)
    monkeypatch.setattr(selection, "SENT_RANGES", sent)
    rows = spark.range(20_000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 'large' WHEN id % 30 = 0 THEN 'steady' WHEN id < 100 THEN 'small' WHEN id = 9999 THEN 'one' END AS site",
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 30 = 0 THEN 4.5D WHEN id % 11 = 0 THEN 1e12 * rand(1) ELSE round(100 * rand(2) - 20, 1) END AS value",
    ).union(spark.sql("SELECT 'blank', CAST(NULL AS DOUBLE)"))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    got = {r.key.site: r.percentiles for r in selection.exact_percentiles(rows, ["site"], "value", SHARES).collect()}
    want = rows.groupBy("site").agg(F.percentile("value", F.array(*map(F.lit, SHARES))).alias("q")).where("q IS NOT NULL")
    assert got == {r.site: r.q for r in want.collect()} and len(got) == 5


def test_no_rows(spark):
    rows = spark.createDataFrame([], "site string, value double")
    assert selection.exact_percentiles(rows, ["site"], "value", [0.5]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_split_series_are_treated_alike(spark, data_dir, scale):
    rows = stages.target_rows(spark, os.path.join(data_dir, scale))
    columns = [*METRIC_KEYS, "pos", "value", "rule", "treated", "lower_fence", "upper_fence"]
    whole = outliers.treat_outliers(rows).select(columns)
    split = outliers.treat_outliers(rows, split_series=True).select(columns)
    assert whole.count() == split.count() > 0
    assert whole.exceptAll(split).count() == 0
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
