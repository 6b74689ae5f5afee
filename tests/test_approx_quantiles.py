"""Approximate quantiles against brute-force ranks of the same values."""

import os

import numpy as np
import pytest

from netpulse.plans import measurement_jobs as jobs
from netpulse.plans import stages


def _within(values, q, got, tol=0.01):
    """``got`` is a value, of the nearest rank there is or within 1% of n in rank."""
    v = np.sort(np.asarray(values))
    ranks = np.nonzero(v == got)[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - q * len(v))) <= max(tol * len(v), 0.5, 1 - q * len(v))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_site_quantiles_within_rank_error(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = jobs.approx_metric_quantiles(spark, base).toPandas()
    clean = stages.clean(spark, base).toPandas()
    for r in got.itertuples():
        vals = clean.loc[clean.site_code == r.site_code, r.metric].dropna().to_numpy()
        assert len(vals) == r.n
        for q, name in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _within(vals, q, getattr(r, name)), (r.site_code, r.metric, name)


def test_series_fences_from_quartiles(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = jobs.approx_outlier_fences(spark, base).toPandas()
    targets = jobs.select_targets(spark, base).toPandas()
    keys = ["site_code", "probe_code", "direction", "metric"]
    groups = {k: g["value"].to_numpy() for k, g in targets.groupby(keys)}
    for r in got.itertuples():
        vals = groups[(r.site_code, r.probe_code, r.direction, r.metric)]
        assert _within(vals, 0.25, r.q1) and _within(vals, 0.75, r.q3)
        assert np.isclose(r.lower_fence, r.q1 - 1.5 * (r.q3 - r.q1))
        assert np.isclose(r.upper_fence, r.q3 + 1.5 * (r.q3 - r.q1))
