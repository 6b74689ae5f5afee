"""Monthly percentiles from stored daily summaries, with files arriving one batch after another."""

import os

import numpy as np
import pytest

from netpulse.operators import cleaning, summaries
from netpulse.plans import measurement_jobs as jobs
from netpulse.session import new_table_path
from netpulse.sources import ingest, measurements
from netpulse.sources.tables import inputs

METRICS = ["upload", "download", "latency", "packet_loss", "jitter"]


def check(got, rows):
    """Every percentile is a value of its month within the allowed distance in rank."""
    rows = rows.assign(month=rows["ts"].dt.to_period("M").dt.start_time.dt.date)
    want = {(site, m, month): np.sort(own[m].dropna().to_numpy()) for (site, month), own in rows.groupby(["site_code", "month"]) for m in METRICS}
    want = {k: v for k, v in want.items() if len(v)}
    assert {(r.site_code, r.metric, r.month): r.n for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        values = want[r.site_code, r.metric, r.month]
        for name, q in summaries.PERCENTILES.items():
            ranks = np.flatnonzero(values == r[name]) + 1
            assert len(ranks) and np.abs(ranks - q * r.n).min() <= max(1, 0.01 * r.n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_percentiles_within_rank_error(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    check(jobs.monthly_metric_percentiles(spark, base).collect(), jobs.drop_metricless_rows(spark, base).toPandas())


def test_files_in_batches_renew_only_their_days(spark, data_dir):
    tables = inputs(spark, os.path.join(data_dir, "sf0.001"))
    files = tables["files"].orderBy("uploaded_at", "file_id").toPandas()
    path, late = new_table_path(spark, "test_summaries"), files["replaces_file_id"].notna()
    # First most files, then single ones: a late file and corrected ones.
    batches = [files[~late].iloc[:-1], files[~late].iloc[-1:], files[late].iloc[:1], files[late].iloc[1:]]
    seen = []
    for version, batch in enumerate(batches):
        seen += batch["file_id"].tolist()
        known = tables["files"].where(tables["files"]["file_id"].isin(seen))
        raw = measurements.read_all(tables["readings"], known, tables["cells"])
        kept = cleaning.drop_metricless_rows(cleaning.indexed_lines(ingest.current_lines(raw)))
        new = tables["files"].where(tables["files"]["file_id"].isin(batch["file_id"].tolist()))
        days = summaries.touched_days(cleaning.parse_event_time(raw), new) if version else None
        summaries.renew_summaries(path, kept, version, days)
        if version:
            written = {(r.site_code, r.day) for r in spark.read.parquet(f"{path}/version={version}").collect()}
            assert written == {tuple(r) for r in days.collect()} and len(written) < 200
        if version == 1:  # a batch that is run again changes nothing
            summaries.renew_summaries(path, kept, version, days)
    check(summaries.monthly_percentiles(summaries.latest_summaries(spark, path)).collect(), kept.toPandas())
