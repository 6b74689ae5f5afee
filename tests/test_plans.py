"""Physical plans: no Python in the native jobs, partitioned windows, one shuffle per series."""

import os

import pytest

from netpulse.plans import forecasting, stages
from netpulse.plans import measurement_jobs as jobs
from netpulse.sources.tables import table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["treat_outliers", "score_forecasts", "autocorrelation", "metric_correlations", "forecast_table"])
def test_native_jobs_run_no_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_windows_are_partitioned(spark, data_dir):
    plan = _plan(jobs.treat_outliers(spark, os.path.join(data_dir, "sf0.001")))
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(site_code" in line or "windowspecdefinition(_part" in line


def test_large_inputs_get_more_tasks(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    assert stages.target_rows(spark, base).rdd.getNumPartitions() <= 8
    monkeypatch.setattr(stages, "TASK_BYTES", stages.input_size(spark, base) // 20)
    rows = jobs.scale_target(spark, base)
    assert "REPARTITION_BY_NUM" in _plan(rows)
    assert rows.rdd.getNumPartitions() >= 20


def test_tasks_follow_the_input_below_the_number_of_shuffle_parts(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(stages, "TASK_BYTES", stages.input_size(spark, base) // 6)  # between 4 cores and 8 parts
    rows = stages.clean(spark, base)
    assert stages.spread(spark, base, rows, ["site_code"]).rdd.getNumPartitions() in (6, 7)


def test_written_tables_of_large_inputs_are_shuffled_in_small_shares(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    for name in ("qos_readings", "qos_files", "workbook_cells"):
        spark.range(60_000).selectExpr("id", "uuid() AS line").write.parquet(f"{base}/{name}.parquet")
    monkeypatch.setattr(stages, "TASK_BYTES", stages.input_size(spark, base) // 80)
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(least, "1b")  # else shares of such small tables are joined
    before = dict(spark.conf.getAll)
    try:
        lines = stages.materialized(spark, base, "lines", lambda: table(spark, base, "qos_readings").dropDuplicates(["id"]))
        assert {k: spark.conf.get(k) for k in before} == before
    finally:
        spark.conf.unset(least)
    assert len(lines.inputFiles()) > 8  # the number of shuffle parts in these tests
    assert lines.count() == 60_000


def test_lines_are_parsed_once(spark, data_dir):
    kept = jobs.index_by_time(spark, os.path.join(data_dir, "sf0.001")), jobs._kept(spark, os.path.join(data_dir, "sf0.001"))
    assert "split(" in _plan(kept[0]) and "split(" not in _plan(kept[1])


def test_history_with_forecast_shuffles_the_history_once(spark, data_dir):
    files = jobs.history_with_forecast(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    values = [f for f in files if "clean_series" not in f]
    assert values and all("recent_history" in f for f in values)


def test_one_series_shuffle_from_clean_rows_to_model_rows(spark, data_dir):
    from netpulse.operators import cleaning
    from netpulse.sources import ingest
    from netpulse.sources.tables import inputs
    from netpulse.sources.measurements import read_all

    t = inputs(spark, os.path.join(data_dir, "sf0.001"))
    current = ingest.current_lines(read_all(t["readings"], t["files"], t["cells"]))
    rows = forecasting.model_rows(cleaning.clean_measurements(current))
    plan = _plan(rows)
    series_shuffles = [l for l in plan.splitlines() if "hashpartitioning(site_code" in l]
    assert len(series_shuffles) == 1, series_shuffles
