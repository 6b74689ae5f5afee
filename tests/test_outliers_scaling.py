import pytest
from pyspark.sql import functions as F

from netpulse.operators import outliers, scaling

SCHEMA = "site_code string, probe_code string, direction string, metric string, pos bigint, hour int, value double"


def _long(spark, values, metric="latency", hours=None):
    hours = hours or [9] * len(values)
    rows = [("S", "AP", "upload", metric, i + 1, hours[i], float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_clip_example(spark):
    got = outliers.clip_outliers(_long(spark, [1, 2, 3, 4, 100])).orderBy("pos").collect()
    assert [r.clipped for r in got] == [1, 2, 3, 4, 7]
    assert [r.changed for r in got] == [False, False, False, False, True]


def test_value_on_fence_unchanged(spark):
    # quartiles 45.9 and 69.3 put the lower fence at 10.800000000000004 before rounding
    got = outliers.clip_outliers(_long(spark, [10.8, 45.9, 50, 69.3, 80])).orderBy("pos").collect()
    assert got[0].clipped == 10.8 and got[0].changed is False


def test_log_median_example(spark):
    got = outliers.replace_log_outliers(_long(spark, [10, 11, 12, 13, 1000], metric="upload")).orderBy("pos").collect()
    assert [r.replaced for r in got] == [10, 11, 12, 13, 12]


def test_treat_rules_by_metric(spark):
    df = _long(spark, [1, 2, 3, 4, 100], "packet_loss").unionByName(_long(spark, [1, 2, 3, 4, 100], "Download"))
    got = outliers.treat_outliers(df).collect()
    rules = {r.metric: r.rule for r in got}
    assert rules == {"packet_loss": "none", "Download": "clip"}
    assert sorted(r.treated for r in got if r.metric == "packet_loss") == [1, 2, 3, 4, 100]
    report = {r.metric: r for r in outliers.outlier_report(outliers.treat_outliers(df)).collect()}
    assert report["Download"].treated_count == 1 and report["packet_loss"].treated_count == 0
    assert report["packet_loss"].lower_fence is None


def test_bound_by_history_example(spark):
    hist = _long(spark, list(range(101)), metric="download")
    bounds = outliers.history_bounds(hist)
    fc = spark.createDataFrame([("S", "AP", "upload", "download", i + 1, v) for i, v in enumerate([-3.0, 50.0, 200.0])],
                               "site_code string, probe_code string, direction string, metric string, step int, predicted double")
    got = outliers.bound_by_history(fc, bounds).orderBy("step").collect()
    assert [r.bounded for r in got] == [5.0, 50.0, 95.0]


def test_bound_by_domain(spark):
    rows = [("packet_loss", -1.0), ("packet_loss", 12.0), ("jitter", -2.0), ("latency", 0.2), ("upload", 0.0), ("latency", None)]
    df = spark.createDataFrame([(m, v) for m, v in rows], "metric string, predicted double")
    got = [r.bounded for r in outliers.bound_by_domain(df).collect()]
    assert got == [0.0, 10.0, 0.0, 1.0, 0.1, None]


def test_scale_and_invert(spark):
    df = _long(spark, [2, 4, 6]).withColumn("treated", F.col("value"))
    df = df.unionByName(_long(spark, [5, 5, 5], "jitter").withColumn("treated", F.col("value")))
    scaled = scaling.scale_target(df)
    got = {(r.metric, r.pos): r for r in scaling.invert_scaler(scaled).collect()}
    assert [round(got[("latency", i)].scaled, 12) for i in (1, 2, 3)] == [0.1, 0.5, 0.9]
    assert [got[("jitter", i)].scaled for i in (1, 2, 3)] == [0.1, 0.1, 0.1]
    for r in got.values():
        assert r.restored == pytest.approx(r.treated)


def test_regressor_scaling_outside_unit_range(spark):
    hist = spark.createDataFrame([("S", "AP", "upload", i, float(d)) for i, d in enumerate([1, 2, 3, 4, 5])],
                                 "site_code string, probe_code string, direction string, pos bigint, dow double")
    fut = spark.createDataFrame([("S", "AP", "upload", 1, 6.0), ("S", "AP", "upload", 2, 7.0)],
                                "site_code string, probe_code string, direction string, step int, dow double")
    got = scaling.apply_scaler(fut, scaling.regressor_scaler(hist, ["dow"]), ["dow"]).orderBy("step").collect()
    assert [r.dow for r in got] == [1.25, 1.5]
    const = scaling.scale_regressors(hist.withColumn("dow", F.lit(3.0)), ["dow"]).collect()
    assert all(r.dow == 0.0 for r in const)
