"""Jobs over a folder of landed tables: ingest, clean, treat, scale, score and report.

Each job takes a SparkSession and the folder holding the parquet tables and
returns a DataFrame with the job's output columns. Jobs that must leave a table
behind write it below the session's shared work folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.columns import FILLED, METRIC_KEYS, REGRESSORS, SERIES, TEXT_FIELDS
from netpulse.functions.stats import SKETCH_SIZE, sketch_quantiles
from netpulse.operators import (
    alerts,
    baseline,
    cleaning,
    diagnostics,
    features,
    incidents,
    intervals,
    outliers,
    reports,
    scaling,
    scoring,
    summaries,
    targets,
    trends,
)
from netpulse.plans import stages
from netpulse.session import new_table_path, write_table
from netpulse.sources import ingest, measurements, received
from netpulse.sources.tables import inputs, table

# Steps of a holdout that one task takes where long series are split.
CHUNK_STEPS = 100_000

# --- sources and landing -------------------------------------------------------


def read_delimited(spark: SparkSession, base: str) -> DataFrame:
    t = inputs(spark, base)
    return measurements.read_delimited(t["readings"], t["files"])


def read_workbooks(spark: SparkSession, base: str) -> DataFrame:
    t = inputs(spark, base)
    return measurements.read_workbooks(t["cells"])


def read_measurements(spark: SparkSession, base: str) -> DataFrame:
    t = inputs(spark, base)
    return measurements.read_measurements(t["readings"], t["files"], t["cells"])


def ingest_measurement_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the current-lines table and its quarantine; return the current lines."""
    lines = stages.current(spark, base)
    write_table(ingest.quarantine_bad_lines(lines), new_table_path(spark, "quarantine"))
    return lines


def import_uploaded_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw table of newly received files and the table of unreadable ones; return the raw table."""
    return received.import_files(table(spark, base, "upload_inbox"))[0]


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the quarantine of lines that cannot enter a series."""
    return write_table(
        ingest.quarantine_bad_lines(stages.current(spark, base)), new_table_path(spark, "quarantine")
    )


def file_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return ingest.file_quality_report(stages.raw(spark, base), inputs(spark, base)["files"])


def series_catalog(spark: SparkSession, base: str) -> DataFrame:
    return ingest.series_catalog(stages.current(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    t = inputs(spark, base)
    return ingest.late_arrival_report(t["readings"], t["files"])


# --- cleaning ------------------------------------------------------------------


def drop_blank_rows(spark: SparkSession, base: str) -> DataFrame:
    kept = cleaning.drop_blank_rows(stages.current(spark, base))
    return kept.select("file_id", "source_row", "site_code", "probe_code", "direction", *TEXT_FIELDS)


def tidy_columns(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.tidy_columns(cleaning.drop_blank_rows(stages.current(spark, base)))


def parse_event_time(spark: SparkSession, base: str) -> DataFrame:
    timed = cleaning.parse_event_time(stages.current(spark, base))
    return timed.select("file_id", "source_row", "tanggal", "jam", "ts")


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    tidy = cleaning.tidy_columns(cleaning.drop_blank_rows(stages.current(spark, base)))
    return cleaning.coerce_numeric(tidy).select("file_id", "source_row", *FILLED)


def index_by_time(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.indexed_lines(stages.current(spark, base))


def drop_metricless_rows(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_metricless_rows(cleaning.indexed_lines(stages.current(spark, base)))


def _kept(spark: SparkSession, base: str) -> DataFrame:
    lines = stages.spread(spark, base, stages.parsed(spark, base), SERIES)
    return cleaning.drop_metricless_rows(cleaning.index_by_time(lines))


def interpolate_gaps(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.interpolate_gaps(_kept(spark, base)).select(*cleaning.FILLED_COLUMNS)


def fill_edges(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fill_gaps(_kept(spark, base)).select(*cleaning.FILLED_COLUMNS)


def repair_non_finite(spark: SparkSession, base: str) -> DataFrame:
    fixed = cleaning.repair_non_finite(_kept(spark, base))
    return fixed.select(*SERIES, "pos", "latency", "packet_loss", "jitter", "occupancy")


def clean_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean series table and return it."""
    return stages.clean(spark, base)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    return stages.clean(spark, base).select(*SERIES, "pos", "ts", "hour", "dow")


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.dataset_profile(stages.clean(spark, base))


def metric_correlations(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.metric_correlations(stages.clean(spark, base))


def last_observation(spark: SparkSession, base: str) -> DataFrame:
    return targets.last_observation(stages.clean(spark, base))


# --- targets and outliers ----------------------------------------------------------


def select_targets(spark: SparkSession, base: str) -> DataFrame:
    return stages.target_rows(spark, base).select(*targets.TARGET_COLUMNS)


def split_holdout(spark: SparkSession, base: str) -> DataFrame:
    split = targets.split_holdout(stages.target_rows(spark, base))
    return split.select(*METRIC_KEYS, "pos", "ts", "value", "is_train")


def recent_history(spark: SparkSession, base: str) -> DataFrame:
    return targets.recent_history(stages.target_rows(spark, base))


def clip_outliers(spark: SparkSession, base: str) -> DataFrame:
    clipped = outliers.clip_outliers(stages.target_rows(spark, base))
    return clipped.select(*METRIC_KEYS, "pos", "value", "clipped", "changed")


def replace_log_outliers(spark: SparkSession, base: str) -> DataFrame:
    replaced = outliers.replace_log_outliers(stages.target_rows(spark, base))
    return replaced.select(*METRIC_KEYS, "pos", "hour", "value", "replaced", "changed")


def treat_outliers(spark: SparkSession, base: str) -> DataFrame:
    return stages.treated(spark, base).select(*METRIC_KEYS, "pos", "ts", "value", "treated", "rule")


def outlier_report(spark: SparkSession, base: str) -> DataFrame:
    return outliers.outlier_report(stages.treated(spark, base))


def treated_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Write the treated series table and return it."""
    rows = outliers.treated_measurements(stages.treated(spark, base)).select(
        *METRIC_KEYS, "pos", "ts", "value", "treated", "rule", "treated_in_metric"
    )
    return write_table(rows, new_table_path(spark, "treated_series"))


def approx_metric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """P5, P25, P50, P75 and P95 of every metric per site, each a measured value of about that rank."""
    values = summaries.site_values(stages.clean(spark, base))
    sketched = values.groupBy("site_code", "metric").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    return sketch_quantiles(sketched, summaries.PERCENTILES)


def approx_outlier_fences(spark: SparkSession, base: str) -> DataFrame:
    """Interquartile fences of every series metric from quartiles that are values of the series."""
    rows = stages.target_rows(spark, base).groupBy(*METRIC_KEYS)
    sketched = rows.agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    quartiles = sketch_quantiles(sketched, {"q1": 0.25, "q3": 0.75})
    spread = F.col("q3") - F.col("q1")
    return quartiles.withColumns({"lower_fence": F.col("q1") - 1.5 * spread, "upper_fence": F.col("q3") + 1.5 * spread})


def monthly_metric_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles per site, metric and month, answered from stored summaries of each day."""
    path = new_table_path(spark, "daily_summaries")
    summaries.renew_summaries(path, _kept(spark, base), version=0)
    return summaries.monthly_percentiles(summaries.latest_summaries(spark, path))


def probe_health_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Write the alert table of slots with unusual latency or packet loss and return it."""
    return write_table(alerts.probe_health_alerts(_kept(spark, base)), new_table_path(spark, "health_alerts"))


# --- scaling and features ------------------------------------------------------------


def scale_target(spark: SparkSession, base: str) -> DataFrame:
    scaled = scaling.scale_target(stages.treated(spark, base))
    return scaled.select(*METRIC_KEYS, "pos", "treated", "scaled", "data_min", "data_max")


def invert_scaler(spark: SparkSession, base: str) -> DataFrame:
    scaled = scaling.scale_target(stages.treated(spark, base))
    return scaling.invert_scaler(scaled).select(*METRIC_KEYS, "pos", "scaled", "restored")


def occupancy_features(spark: SparkSession, base: str) -> DataFrame:
    occ = features.occupancy_features(stages.clean(spark, base))
    return occ.select(*SERIES, "pos", "occupancy", "occupancy_total")


def peak_hour_flag(spark: SparkSession, base: str) -> DataFrame:
    return features.peak_hour_flag(stages.clean(spark, base)).select(*SERIES, "pos", "hour", "is_peak")


def history_regressors(spark: SparkSession, base: str) -> DataFrame:
    return features.history_regressors(stages.clean(spark, base))


def scale_regressors(spark: SparkSession, base: str) -> DataFrame:
    return scaling.scale_regressors(features.history_regressors(stages.clean(spark, base)))


def future_grid(spark: SparkSession, base: str) -> DataFrame:
    return stages.grid(spark, base)


def hourly_profile_lookup(spark: SparkSession, base: str) -> DataFrame:
    looked = features.hourly_profile_lookup(stages.grid(spark, base), stages.clean(spark, base))
    return looked.select(*SERIES, "step", "ts", "hour", "occupancy")


def future_regressors(spark: SparkSession, base: str) -> DataFrame:
    return features.future_regressors(stages.grid(spark, base), stages.clean(spark, base))


def apply_scaler(spark: SparkSession, base: str) -> DataFrame:
    clean = stages.clean(spark, base)
    fut = features.future_regressors(stages.grid(spark, base), clean)
    scaler = scaling.regressor_scaler(features.history_regressors(clean))
    return scaling.apply_scaler(fut, scaler).select(*SERIES, "step", *REGRESSORS)


# --- baseline forecast, scores, diagnostics and reports ---------------------------------


def bound_by_history(spark: SparkSession, base: str) -> DataFrame:
    return stages.naive_future(spark, base).select(*METRIC_KEYS, "step", "ts", "predicted", "bounded")


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return stages.naive_pairs(spark, base)


def smape(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_pairs(_pairs(spark, base)).select(*METRIC_KEYS, "n", F.col("smape").alias("score"))


def fenced_wmape(spark: SparkSession, base: str) -> DataFrame:
    s = scoring.score_pairs(_pairs(spark, base))
    return s.select(
        *METRIC_KEYS,
        F.col("fence_kept").alias("kept"),
        F.col("fenced_applies").alias("applies"),
        F.col("fenced_wmape").alias("score"),
    )


def relative_mae(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_pairs(_pairs(spark, base)).select(*METRIC_KEYS, F.col("relative_mae").alias("score"))


def sparse_series_score(spark: SparkSession, base: str) -> DataFrame:
    s = scoring.score_pairs(_pairs(spark, base))
    return s.select(
        *METRIC_KEYS, "zero_share", F.col("sparse_applies").alias("applies"), F.col("sparse").alias("score")
    )


def trimmed_mape(spark: SparkSession, base: str) -> DataFrame:
    s = scoring.score_pairs(_pairs(spark, base))
    return s.select(*METRIC_KEYS, F.col("trimmed_kept").alias("kept"), F.col("trimmed_mape").alias("score"))


def relative_median_error(spark: SparkSession, base: str) -> DataFrame:
    s = scoring.score_pairs(_pairs(spark, base))
    return s.select(*METRIC_KEYS, F.col("relative_median_error").alias("score"))


def score_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_forecasts(_pairs(spark, base))


def grade_scores(spark: SparkSession, base: str) -> DataFrame:
    return reports.grade_scores(scoring.score_forecasts(_pairs(spark, base)))


def overall_verdict(spark: SparkSession, base: str) -> DataFrame:
    return reports.overall_verdict(scoring.score_forecasts(_pairs(spark, base)))


def holdout_residuals(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.holdout_residuals(_pairs(spark, base))


def _acf(spark: SparkSession, base: str) -> DataFrame:
    chunk_steps = CHUNK_STEPS if stages.split_series(spark) else None
    return diagnostics.acf_arrays(diagnostics.holdout_residuals(_pairs(spark, base)), chunk_steps=chunk_steps)


def autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.autocorrelation(_acf(spark, base))


def partial_autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.partial_autocorrelation(_acf(spark, base))


def ljung_box(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.ljung_box(_acf(spark, base))


def forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    scores = scoring.score_forecasts(_pairs(spark, base))
    return reports.forecast_summary(stages.naive_future(spark, base), scores)


def forecast_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.forecast_table(stages.naive_future(spark, base))


def history_with_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Recent history and its seasonal-naive forecast, which repeats the last three values, on one time axis."""
    recent = write_table(targets.recent_history(stages.target_rows(spark, base)), new_table_path(spark, "recent_history"))
    fut = baseline.future_naive(recent.where("rank <= 3"), stages.grid(spark, base), season=3, column="value")
    return reports.history_with_forecast(recent, fut)


def plan_attainment(spark: SparkSession, base: str) -> DataFrame:
    """Measured speed against each site's subscribed plan."""
    return reports.plan_attainment(_kept(spark, base), table(spark, base, "qos_sites"))


def forecast_vs_actual_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How stored future forecasts compare with what was measured since, per series metric and step."""
    matched = reports.match_forecasts(table(spark, base, "stored_forecasts"), _kept(spark, base))
    return reports.backtest(write_table(matched, new_table_path(spark, "matched_forecasts")))


def series_forecast_accuracy_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean holdout score of each site's series per month of forecast runs, with the month before."""
    return trends.accuracy_trend(table(spark, base, "stored_forecasts"))


def missed_test_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which a probe missed its regular test slots."""
    return trends.missed_test_gaps(_kept(spark, base), stages.tasks_needed(spark, base))


def forecast_intervals(spark: SparkSession, base: str) -> DataFrame:
    """A 90 percent range around each stored future forecast, and the tests since that fell inside."""
    return intervals.forecast_intervals(table(spark, base, "stored_forecasts"), _kept(spark, base))


def crowding_effect(spark: SparkSession, base: str) -> DataFrame:
    """Change of every series metric with each further person present, apart from the time of day."""
    return diagnostics.crowding_effect(stages.treated(spark, base), _kept(spark, base))


def provider_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of all sites of an internet provider, joined into incidents."""
    return incidents.provider_incidents(probe_health_alerts(spark, base), _kept(spark, base), table(spark, base, "qos_sites"))
