"""Accuracy over time and missed slots against plain versions."""

import datetime
import os
from collections import defaultdict

import numpy as np
import pytest

from netpulse.operators import trends
from netpulse.plans import measurement_jobs as jobs

SERIES = ["site_code", "probe_code", "direction"]


def score(metric, actual, predicted):
    """The score of one run's series metric."""
    a, e = np.array(actual), np.abs(np.array(actual) - np.array(predicted))
    if metric in ("upload", "download"):
        found = np.mean(2 * e / (np.abs(a) + np.abs(predicted) + 1e-8))
    elif metric in ("latency", "jitter"):
        q1, q3 = np.percentile(a, [25, 75])
        inside = (a >= round(q1 - 1.5 * (q3 - q1), 9)) & (a <= round(q3 + 1.5 * (q3 - q1), 9))
        if inside.sum() >= len(a) / 2 and np.abs(a[inside]).sum() > 0:
            found = e[inside].sum() / np.abs(a[inside]).sum()
        else:
            found = e.mean() / a.mean() if a.mean() > 0 else 1
    elif np.mean(a == 0) > 0.8:
        mean = round(e.mean(), 9)
        found = (5 if mean < 0.1 else 15 if mean < 0.5 else 25 if mean < 1 else 50) / 100
    else:
        above = np.abs(a) > np.percentile(np.abs(a), 5)
        found = np.mean(e[above] / np.abs(a[above])) if above.any() else 1
    return min(100.0, 100 * found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accuracy_trend(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    points = defaultdict(dict)
    for r in spark.read.parquet(f"{base}/stored_forecasts.parquet").where("phase = 'holdout' AND actual IS NOT NULL AND predicted IS NOT NULL").collect():
        points[r.site_code, r.run_at.date().replace(day=1), r.probe_code, r.direction, r.run_id, r.metric][r.step] = r.actual, r.predicted
    series = defaultdict(list)
    for key, pairs in points.items():
        series[key[:4]].append(score(key[5], *zip(*pairs.values())))
    sites = defaultdict(list)
    for key, scores in series.items():
        sites[key[:2]].append(np.mean(scores))
    got = {(r.site_code, r.month): r for r in jobs.series_forecast_accuracy_trend(spark, base).collect()}
    assert got.keys() == sites.keys()
    for (site, month), scores in sites.items():
        before = max((m for s, m in sites if s == site and m < month), default=None)
        r = got[site, month]
        assert (r.series, r.mean_score) == (len(scores), pytest.approx(np.mean(scores)))
        assert r.previous_score == (pytest.approx(np.mean(sites[site, before])) if before else None)


def gaps(slots):
    """Gaps of one series from the set of its tested slots."""
    monday = lambda t: (t - datetime.timedelta(days=t.weekday())).date()
    weeks, by_pair = {monday(t) for t in slots}, defaultdict(set)
    for t in slots:
        by_pair[t.weekday(), t.hour].add(monday(t))
    regular = {p for p, own in by_pair.items() if 2 * len(own) >= len(weeks)}
    found, open_gap, t = [], [], min(slots)
    while t <= max(slots):
        if (t.weekday(), t.hour) in regular:
            if t not in slots:
                open_gap.append(t)
            elif open_gap:
                found.append((open_gap[0], open_gap[-1], len(open_gap)))
                open_gap = []
        t += datetime.timedelta(hours=1)
    return found + ([(open_gap[0], open_gap[-1], len(open_gap))] if open_gap else [])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_missed_test_gaps(spark, data_dir, scale):
    base, slots = os.path.join(data_dir, scale), defaultdict(set)
    for r in jobs.drop_metricless_rows(spark, base).select(*SERIES, "ts").distinct().collect():
        slots[tuple(r)[:3]].add(r.ts.replace(minute=0, second=0, microsecond=0))
    want = sorted((*key, *gap) for key, own in slots.items() for gap in gaps(own))
    assert want and sorted(map(tuple, jobs.missed_test_gaps(spark, base).collect())) == want


def test_missed_test_gaps_read_their_rows_once(spark, data_dir):
    files = jobs.missed_test_gaps(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and all("tested_slots" in f for f in files)


def test_empty_tables(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    assert trends.accuracy_trend(spark.read.parquet(f"{base}/stored_forecasts.parquet").where("false")).count() == 0
    assert trends.missed_test_gaps(jobs.drop_metricless_rows(spark, base).where("false")).count() == 0
