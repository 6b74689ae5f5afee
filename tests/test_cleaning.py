from datetime import datetime, timedelta

from pyspark.sql import functions as F

from netpulse.operators import cleaning, features, targets

SERIES = ("S-1", "AP-1", "upload")


def _series(spark, values, col="latency"):
    base = datetime(2025, 1, 6, 9)
    rows = []
    for i, v in enumerate(values):
        rows.append((*SERIES, i + 1, base + timedelta(hours=7 * i * i), 1.0, None, v, 0.0, 1.0, None))
    schema = ("site_code string, probe_code string, direction string, pos bigint, ts timestamp_ntz, "
              "upload double, download double, latency double, packet_loss double, jitter double, occupancy double")
    return spark.createDataFrame(rows, schema)


def test_interpolate_by_position_then_fill_edges(spark):
    df = _series(spark, [None, 1.0, None, None, 7.0, None])
    interp = [r.latency for r in cleaning.interpolate_gaps(df).orderBy("pos").collect()]
    assert interp == [None, 1.0, 3.0, 5.0, 7.0, None]
    both = [r.latency for r in cleaning.fill_gaps(df).orderBy("pos").collect()]
    assert both == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]
    edges = [r.latency for r in cleaning.fill_edges(cleaning.interpolate_gaps(df)).orderBy("pos").collect()]
    assert edges == both


def test_all_null_column_stays_null(spark):
    df = _series(spark, [1.0, 2.0])
    rows = cleaning.fill_gaps(df).collect()
    assert all(r.download is None for r in rows) and all(r.occupancy is None for r in rows)


def test_repair_uses_series_mean_then_zero(spark):
    df = _series(spark, [1.0, None, 3.0])
    rows = cleaning.repair_non_finite(df).orderBy("pos").collect()
    assert [r.latency for r in rows] == [1.0, 2.0, 3.0]
    assert [r.occupancy for r in rows] == [0.0, 0.0, 0.0]


def test_split_counts(spark):
    rows = []
    for n in (1, 7, 75, 90):
        rows += [(f"S{n}", "AP", "upload", "latency", i + 1, float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "site_code string, probe_code string, direction string, metric string, pos bigint, value double")
    got = targets.split_holdout(df).groupBy("site_code").agg(F.count_if("is_train").alias("t")).collect()
    assert {r.site_code: r.t for r in got} == {"S1": 0, "S7": 5, "S75": 60, "S90": 72}


def test_occupancy_rounding_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (None,)], "occupancy double")
    got = [r.occupancy for r in features.occupancy_features(df).collect()]
    assert got == [2, 4, 0]


def test_future_grid_after_friday(spark):
    anchors = spark.createDataFrame([(*SERIES, datetime(2025, 6, 27, 9, 0))],
                                    "site_code string, probe_code string, direction string, last_ts timestamp_ntz")
    grid = features.future_grid(anchors, 2).orderBy("step").collect()
    assert [r.step for r in grid] == [1, 2, 3, 4, 5, 6]
    assert [r.ts for r in grid[:3]] == [datetime(2025, 6, 28, h) for h in (9, 13, 17)]
    assert grid[3].ts == datetime(2025, 6, 29, 9)


def test_hourly_profile_lookup(spark):
    clean = spark.createDataFrame(
        [(*SERIES, 1, datetime(2025, 1, 6, 9), 9, 2.0), (*SERIES, 2, datetime(2025, 1, 6, 9, 30), 9, 3.0),
         (*SERIES, 3, datetime(2025, 1, 6, 13), 13, 7.0)],
        "site_code string, probe_code string, direction string, pos bigint, ts timestamp_ntz, hour int, occupancy double")
    grid = spark.createDataFrame([(*SERIES, i + 1, datetime(2025, 1, 7, h)) for i, h in enumerate((9, 13, 17))],
                                 "site_code string, probe_code string, direction string, step int, ts timestamp_ntz")
    got = features.hourly_profile_lookup(grid, clean).orderBy("step").collect()
    assert [r.occupancy for r in got] == [2, 7, 4]


def test_peak_flag(spark):
    df = spark.createDataFrame([(h,) for h in (8, 9, 13, 17, 18)], "hour int")
    assert [r.is_peak for r in features.peak_hour_flag(df).collect()] == [0, 1, 1, 1, 0]
