"""Outlier rules per series metric, their report, and forecast bounds.

Fences are exact quantiles with linear interpolation (P_q at rank 1 + (n-1) q),
taken per series metric over all its rows in a window, so no extra shuffle. For
series too large for one task, the same quantiles come from passes over the data
and are joined to the rows (``split_series``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS
from netpulse.functions.stats import clip, quartile_fences
from netpulse.operators.selection import exact_percentiles

RULE_LOG_MEDIAN, RULE_NONE, RULE_CLIP = "log_median", "none", "clip"
SPEED_METRICS = ("upload", "download")


def outlier_rule(metric: Column) -> Column:
    """Rule by metric name, case ignored: upload uses log-median, packet loss none, else clip."""
    name = F.lower(metric)
    return (
        F.when(name.contains("upload"), F.lit(RULE_LOG_MEDIAN))
        .when(name.contains("packet_loss"), F.lit(RULE_NONE))
        .otherwise(F.lit(RULE_CLIP))
    )


def _with_clip_fences(df: DataFrame, k: float) -> DataFrame:
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75))).over(
        Window.partitionBy(*METRIC_KEYS)
    )
    staged = df.withColumn("_q", q)
    lo, hi = quartile_fences(F.col("_q")[0], F.col("_q")[1], k)
    return staged.withColumn("clip_lower", lo).withColumn("clip_upper", hi).drop("_q")


def _with_log_fences(df: DataFrame, k: float) -> DataFrame:
    staged = df.withColumn("_log", F.log1p(F.col("value")))
    q = F.percentile(F.col("_log"), F.array(F.lit(0.25), F.lit(0.75))).over(
        Window.partitionBy(*METRIC_KEYS)
    )
    staged = staged.withColumn("_lq", q)
    lo, hi = quartile_fences(F.col("_lq")[0], F.col("_lq")[1], k)
    hour_median = F.median(F.col("value")).over(Window.partitionBy(*METRIC_KEYS, "hour"))
    return (
        staged.withColumn("log_lower", lo)
        .withColumn("log_upper", hi)
        .withColumn("hour_median", hour_median)
        .drop("_lq")
    )


def _with_selected_fences(df: DataFrame, k: float) -> DataFrame:
    """The columns of both fence functions above, without holding a series metric in one task."""
    staged = df.withColumn("_log", F.log1p(F.col("value")))
    found = [
        (METRIC_KEYS, "value", (0.25, 0.75), "_q"),
        (METRIC_KEYS, "_log", (0.25, 0.75), "_lq"),
        ([*METRIC_KEYS, "hour"], "value", (0.5,), "_median"),
    ]
    for keys, column, shares, name in found:
        own = exact_percentiles(staged, keys, column, shares).select(F.col("key").alias("_key"), F.col("percentiles").alias(name))
        staged = staged.withColumn("_key", F.struct(*keys)).join(own, "_key", "left").drop("_key")
    lo, hi = quartile_fences(F.col("_q")[0], F.col("_q")[1], k)
    log_lo, log_hi = quartile_fences(F.col("_lq")[0], F.col("_lq")[1], k)
    added = {"clip_lower": lo, "clip_upper": hi, "log_lower": log_lo, "log_upper": log_hi, "hour_median": F.col("_median")[0]}
    return staged.withColumns(added).drop("_q", "_lq", "_median")


def _clipped() -> Column:
    return clip(F.col("value"), F.col("clip_lower"), F.col("clip_upper"))


def _log_replaced() -> Column:
    log = F.col("_log")
    outside = log.isNotNull() & ((log < F.col("log_lower")) | (log > F.col("log_upper")))
    return F.when(outside, F.col("hour_median")).otherwise(F.col("value"))


def clip_outliers(targets: DataFrame, k: float = 1.5) -> DataFrame:
    """Clip each value to its series metric's interquartile fences; flag changed values."""
    staged = _with_clip_fences(targets, k).withColumn("clipped", _clipped())
    return staged.withColumn("changed", F.col("clipped") != F.col("value"))


def replace_log_outliers(targets: DataFrame, k: float = 1.5) -> DataFrame:
    """Replace values outside the fences of ln(1 + value) by the median at that hour of day.

    The hourly median is of the raw values, outliers included. Values of -1 or
    less have no logarithm and are never outliers.
    """
    staged = _with_log_fences(targets, k).withColumn("replaced", _log_replaced())
    return staged.withColumn("changed", F.col("replaced") != F.col("value")).drop("_log")


def treat_outliers(targets: DataFrame, k: float = 1.5, split_series: bool = False) -> DataFrame:
    """Apply each metric's rule; adds ``rule``, ``treated`` and the fences the rule used.

    ``split_series`` spreads each series metric over many tasks; the result is the same.
    """
    ruled = targets.withColumn("rule", outlier_rule(F.col("metric")))
    staged = _with_selected_fences(ruled, k) if split_series else _with_log_fences(_with_clip_fences(ruled, k), k)
    rule = F.col("rule")
    treated = (
        F.when(rule == RULE_LOG_MEDIAN, _log_replaced())
        .when(rule == RULE_CLIP, _clipped())
        .otherwise(F.col("value"))
    )
    return (
        staged.withColumn("treated", treated)
        .withColumn(
            "lower_fence",
            F.when(rule == RULE_LOG_MEDIAN, F.col("log_lower")).when(rule == RULE_CLIP, F.col("clip_lower")),
        )
        .withColumn(
            "upper_fence",
            F.when(rule == RULE_LOG_MEDIAN, F.col("log_upper")).when(rule == RULE_CLIP, F.col("clip_upper")),
        )
        .drop("_log", "log_lower", "log_upper", "clip_lower", "clip_upper", "hour_median")
    )


def outlier_report(treated: DataFrame) -> DataFrame:
    """Per series metric: rule, fences used, rows, and how many values the rule changed."""
    return treated.groupBy(*METRIC_KEYS).agg(
        F.first("rule").alias("rule"),
        F.first("lower_fence").alias("lower_fence"),
        F.first("upper_fence").alias("upper_fence"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("treated") != F.col("value")).alias("treated_count"),
    )


def treated_measurements(treated: DataFrame) -> DataFrame:
    """Treated rows with ``treated_in_metric``, the series metric's count of changed values."""
    changed = F.count_if(F.col("treated") != F.col("value")).over(Window.partitionBy(*METRIC_KEYS))
    return treated.withColumn("treated_in_metric", changed)


def history_bounds(targets: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Per speed series metric: P5 and P95 of its cleaned values before treatment."""
    speeds = targets.where(F.col("metric").isin(*SPEED_METRICS))
    q = F.percentile(F.col("value"), F.array(F.lit(lo), F.lit(hi)))
    return (
        speeds.groupBy(*METRIC_KEYS)
        .agg(q.alias("_q"))
        .select(*METRIC_KEYS, F.col("_q")[0].alias("bound_lower"), F.col("_q")[1].alias("bound_upper"))
    )


def bound_by_history(forecast: DataFrame, bounds: DataFrame, column: str = "predicted") -> DataFrame:
    """Add ``bounded``: future upload and download forecasts clipped to history's P5..P95.

    Other metrics keep their prediction. ``bounds`` comes from ``history_bounds``.
    """
    joined = forecast.join(bounds, METRIC_KEYS, "left")
    return joined.withColumn(
        "bounded", clip(F.col(column), F.col("bound_lower"), F.col("bound_upper"))
    ).drop("bound_lower", "bound_upper")


def bound_by_domain(forecast: DataFrame, speed_floor: float = 0.1, column: str = "predicted") -> DataFrame:
    """Add ``bounded``: physical ranges. Loss 0..10, jitter >= 0, latency >= 1, speed >= floor."""
    name = F.lower(F.col("metric"))
    x = F.col(column)
    bounded = (
        F.when(x.isNull(), x)
        .when(name.contains("packet_loss"), F.least(F.greatest(x, F.lit(0.0)), F.lit(10.0)))
        .when(name.contains("jitter"), F.greatest(x, F.lit(0.0)))
        .when(name.contains("latency"), F.greatest(x, F.lit(1.0)))
        .when(F.col("metric").isin(*SPEED_METRICS), F.greatest(x, F.lit(speed_floor)))
        .otherwise(x)
    )
    return forecast.withColumn("bounded", bounded)
