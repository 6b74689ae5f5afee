"""Provider incidents, forecast ranges and the effect of crowding against plain versions."""

import datetime
import math
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from netpulse.operators import incidents
from netpulse.plans import measurement_jobs as jobs

SERIES = ["site_code", "probe_code", "direction"]
METRICS = ["upload", "download", "latency", "packet_loss", "jitter"]


def near(got, want):
    return got == want or (got is not None and want is not None and got == pytest.approx(want, rel=1e-6, abs=1e-8))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_provider_incidents(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    sites = {r.site_code: r for r in spark.read.parquet(f"{base}/qos_sites.parquet").collect() if (r.isp_name or "").strip()}
    def utc(site, local):
        return local.replace(tzinfo=ZoneInfo(sites[site].time_zone)).astimezone(datetime.timezone.utc).replace(tzinfo=None)
    alerts, measured = defaultdict(list), defaultdict(set)
    for r in jobs.probe_health_alerts(spark, base).collect():
        if r.site_code in sites:
            at = utc(r.site_code, datetime.datetime.combine(r.slot_date, datetime.time(r.hour)))
            alerts[sites[r.site_code].isp_name.strip(" ").lower()].append((at, r.site_code))
    for r in jobs.drop_metricless_rows(spark, base).where("latency IS NOT NULL OR packet_loss IS NOT NULL").select("site_code", "ts").collect():
        if r.site_code in sites:
            measured[sites[r.site_code].isp_name.strip(" ").lower()].add((utc(r.site_code, r.ts.replace(minute=0, second=0, microsecond=0)), r.site_code))
    want = set()
    for provider, own in alerts.items():
        runs = []
        for alert in sorted(own):
            if runs and alert[0] - runs[-1][-1][0] <= datetime.timedelta(hours=4):
                runs[-1].append(alert)
            else:
                runs.append([alert])
        for run in runs:
            first, last = run[0][0], run[-1][0]
            want.add((provider, first, last, len(run), len({s for _, s in run}), len({s for t, s in measured[provider] if first <= t <= last})))
    assert want and set(map(tuple, jobs.provider_incidents(spark, base).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_intervals(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    points = {(r.run_id, r.metric, r.phase, r.step): r for r in spark.read.parquet(f"{base}/stored_forecasts.parquet").collect()}
    errors, tests = defaultdict(list), defaultdict(list)
    for r in points.values():
        if r.phase == "holdout" and r.actual is not None and r.predicted is not None:
            errors[r.run_id, r.metric].append(abs(r.actual - r.predicted))
    for r in jobs.drop_metricless_rows(spark, base).collect():
        for m in METRICS:
            if r[m] is not None:
                tests[*[r[c] for c in SERIES], m, r.ts.replace(minute=0, second=0, microsecond=0)].append(r[m])
    got = {(r.run_id, r.metric, r.step): r for r in jobs.forecast_intervals(spark, base).collect()}
    future = [r for r in points.values() if r.phase == "future" and r.predicted is not None]
    assert len(got) == len(future) > 0 and any(r.tests for r in got.values())
    for r in future:
        own, found = sorted(errors[r.run_id, r.metric]), got[r.run_id, r.metric, r.step]
        k = -(-9 * (len(own) + 1) // 10)
        values = tests[*[r[c] for c in SERIES], r.metric, r.ts.replace(minute=0, second=0, microsecond=0)]
        assert found.tests == len(values)
        if k > len(own):
            assert found.lower is found.upper is found.inside is None
        else:
            low, high = r.predicted - own[k - 1], r.predicted + own[k - 1]
            assert near(found.lower, low) and near(found.upper, high)
            assert found.inside == sum(low - 1e-9 <= v <= high + 1e-9 for v in values)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_crowding_effect(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    rows = {tuple(r[c] for c in [*SERIES, "pos"]): r for r in jobs.drop_metricless_rows(spark, base).collect()}
    pairs = defaultdict(list)
    for r in jobs.treat_outliers(spark, base).collect():
        measured = rows[tuple(r[c] for c in [*SERIES, "pos"])]
        if measured.occupancy is not None and measured[r.metric] is not None:
            pairs[tuple(r[c] for c in [*SERIES, "metric"])].append((r.ts.hour, measured.occupancy, r.treated))
    got = {tuple(r)[:4]: r for r in jobs.crowding_effect(spark, base).collect()}
    assert got.keys() == pairs.keys() and got
    for key, own in pairs.items():
        hour, x, y = map(np.array, zip(*own))
        dx, dy, varies = x.copy(), y.copy(), [False, False]
        for h in set(hour.tolist()):
            at = hour == h
            varies = [varies[0] or len(set(x[at])) > 1, varies[1] or len(set(y[at])) > 1]
            dx[at] -= x[at].mean()
            dy[at] -= y[at].mean()
        change = (dx * dy).sum() / (dx * dx).sum() if varies[0] else None
        together = (dx * dy).sum() / math.sqrt((dx * dx).sum() * (dy * dy).sum()) if all(varies) else None
        r = got[key]
        assert r.tests == len(own) and near(r.mean_people, x.mean()) and near(r.change_per_person, change) and near(r.correlation, together)
