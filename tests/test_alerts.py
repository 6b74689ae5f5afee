"""Health alerts against a plain search through each series' last four weeks."""

import datetime
import os

import numpy as np
import pytest

from netpulse.operators import alerts
from netpulse.plans import measurement_jobs as jobs

SERIES = ["site_code", "probe_code", "direction"]


def plain(rows):
    found = {}
    for metric in ("latency", "packet_loss"):
        own = rows[rows[metric].notna()]
        own = own.assign(day=own["ts"].dt.normalize(), hour=own["ts"].dt.hour)
        for key, series in own.groupby(SERIES):
            for day, today in series.groupby("day"):
                ago = (day - series["day"]).dt.days
                before = series.loc[(ago >= 1) & (ago <= 28), metric]
                if not len(before):
                    continue
                limit = np.percentile(before, 95)
                for hour, slot in today.groupby("hour"):
                    if slot[metric].median() - limit > 1e-9:
                        found[(*key, day.date(), hour, metric)] = len(slot), slot[metric].median(), limit
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_a_plain_search(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.probe_health_alerts(spark, base).collect()}
    want = plain(jobs.drop_metricless_rows(spark, base).toPandas())
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row)


def test_missing_days_and_values_on_the_threshold(spark):
    at = lambda day, hour=9: (datetime.datetime(2025, 3, 1, hour, 30) + datetime.timedelta(days=day)).isoformat(" ")
    values = [(at(0), 10.0), (at(1), 10.0), (at(1, 13), 10.5), (at(28), 10.6), (at(29), 10.6), (at(29), None), (at(58), 99.0), (at(59), 100.0), (at(59, 17), 98.0)]
    rows = [("S", "P", "upload", t, v, None) for t, v in values]
    table = spark.createDataFrame(rows, "site_code string, probe_code string, direction string, ts string, latency double, packet_loss double")
    table = table.withColumn("ts", table["ts"].cast("timestamp_ntz"))
    got = sorted((r.slot_date.isoformat(), r.hour, r.readings, round(r.threshold, 6)) for r in alerts.probe_health_alerts(table).collect())
    # Day 29 looks back to day 1 only; day 58 has no history, and day 59 only day 58.
    assert got == [("2025-03-02", 13, 1, 10.0), ("2025-03-29", 9, 1, 10.45), ("2025-03-30", 9, 1, 10.59), ("2025-04-29", 9, 1, 99.0)]
    assert alerts.probe_health_alerts(table.where("false")).count() == 0
