import numpy as np
import pytest
from netpulse.plans.forecast_jobs import select_best_from

KEYS = "site_code string, probe_code string, direction string, metric string"


def _pairs(spark, metric, actual, predicted):
    rows = [("S", "AP", "upload", metric, j + 1, float(a), float(f)) for j, (a, f) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, KEYS + ", step int, actual double, predicted double")


def test_select_best_model_ties_and_nan(spark):
    rows = [("S", "AP", "upload", "latency", i + 1, 0, 0, 1, 1, 0, 0, 3, a) for i, a in enumerate([float("nan"), 5.0, 5.0, 7.0])]
    rows.append(("S", "AP", "upload", "jitter", 1, 0, 0, 1, 1, 0, 0, 3, None))
    df = spark.createDataFrame(rows, KEYS + ", candidate_id int, p int, d int, q int, sp int, sd int, sq int, period int, aic double")
    got = {r.metric: r for r in select_best_from(df).collect()}
    assert got["latency"].candidate_id == 2 and got["latency"].error is None
    assert got["jitter"].candidate_id is None and got["jitter"].error == "no_fit"


def test_chi2_tails_against_closed_forms(spark):
    import math

    from pyspark.sql import functions as F

    from netpulse.functions.stats import chi2_upper_tail

    cases = [(1.4, 1), (3.0, 2), (5.0, 3), (7.5, 4), (12.0, 7), (9.0, 10)]
    df = spark.createDataFrame(cases, "x double, k int")
    got = [r.p for r in df.select(chi2_upper_tail(F.col("x"), F.col("k")).alias("p")).collect()]
    for (x, k), p in zip(cases, got):
        if k % 2 == 0:
            want = math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(k // 2))
        else:
            want = math.erfc(math.sqrt(x / 2)) + math.exp(-x / 2) * sum(
                (x / 2) ** (j - 0.5) / math.gamma(j + 0.5) for j in range(1, (k - 1) // 2 + 1))
        assert p == pytest.approx(want, abs=1e-6)
