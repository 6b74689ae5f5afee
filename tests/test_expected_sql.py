"""Spark jobs against the DuckDB statements of what they return, on the generated tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from netpulse.plans import measurement_jobs as jobs
from netpulse.plans import expected_sql

KEYS = {
    "read_delimited": ["file_id", "source_row"],
    "read_workbooks": ["file_id", "source_row"],
    "read_measurements": ["file_id", "source_row"],
    "ingest_measurement_files": ["file_id", "source_row"],
    "parse_event_time": ["file_id", "source_row"],
    "quarantine_bad_lines": ["file_id", "source_row"],
    "series_catalog": ["site_code", "probe_code", "direction"],
    "clean_measurements": ["site_code", "probe_code", "direction", "pos"],
    "dataset_profile": ["site_code", "probe_code", "direction"],
    "last_observation": ["site_code", "probe_code", "direction"],
    "select_targets": ["site_code", "probe_code", "direction", "metric", "pos"],
    "treat_outliers": ["site_code", "probe_code", "direction", "metric", "pos"],
    "outlier_report": ["site_code", "probe_code", "direction", "metric"],
    "score_forecasts": ["site_code", "probe_code", "direction", "metric"],
    "smape": ["site_code", "probe_code", "direction", "metric"],
}
TABLES = ["qos_readings", "qos_files", "workbook_cells", "qos_sites", "forecast_requests"]


def _duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _norm(df, cols, keys):
    df = df[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    df = df.astype(object).where(pd.notna(df), None)
    return df.sort_values(keys, kind="stable").reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_matches_expected_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, base).toPandas()
    want = _duck(base, expected_sql.BY_QUERY[name])
    assert len(got) == len(want)
    cols = [c for c in got.columns]
    assert set(cols) <= set(want.columns)
    g, w = _norm(got, cols, KEYS[name]), _norm(want, cols, KEYS[name])
    bad = []
    for c in cols:
        for i, (x, y) in enumerate(zip(g[c], w[c])):
            if not _same(x, y):
                bad.append((c, i, x, y))
                break
    assert not bad, bad[:5]
