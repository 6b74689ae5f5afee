"""Long-form targets, the train/holdout split and per-series anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, SERIES

TARGET_COLUMNS = METRIC_KEYS + ["pos", "ts", "value"]


def metric_window() -> Window:
    """All rows of one series metric."""
    return Window.partitionBy(*METRIC_KEYS)


def select_targets(clean: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Unpivot clean series into the metrics to forecast.

    Targets are latency, packet loss, jitter and the series' own speed metric
    (its direction), each where the column has values. Clean series are gap
    filled, so a target's value is never null. ``carry`` names extra wide
    columns to keep on every target row.
    """
    carry = list(carry or [])
    speed = F.when(F.col("direction") == "upload", F.col("upload")).otherwise(F.col("download"))
    pairs = F.array(
        F.struct(F.lit("latency").alias("metric"), F.col("latency").alias("value")),
        F.struct(F.lit("packet_loss").alias("metric"), F.col("packet_loss").alias("value")),
        F.struct(F.lit("jitter").alias("metric"), F.col("jitter").alias("value")),
        F.struct(F.col("direction").alias("metric"), speed.alias("value")),
    )
    return (
        clean.select(*SERIES, "pos", "ts", "hour", *carry, F.inline(pairs))
        .where(F.col("value").isNotNull())
        .select(*TARGET_COLUMNS, "hour", *carry)
    )


def split_holdout(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Mark the first ``floor(fraction * n)`` rows of each series metric as training.

    The split is by position, never by time, so rows sharing a timestamp may fall
    on both sides. Adds ``n`` (rows of the series metric), ``n_train`` and ``is_train``.
    """
    w = metric_window()
    return (
        df.withColumn("n", F.count(F.lit(1)).over(w))
        .withColumn("n_train", F.floor(F.col("n") * fraction).cast("bigint"))
        .withColumn("is_train", F.col("pos") <= F.col("n_train"))
    )


def last_observation(clean: DataFrame) -> DataFrame:
    """Per series: row count, last position and the time of the last row."""
    return clean.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("pos").alias("last_pos"),
        F.max_by("ts", "pos").alias("last_ts"),
    )


def recent_history(targets: DataFrame, n: int = 72) -> DataFrame:
    """The last ``n`` values of each series metric, ranked 1 for the last row."""
    w = Window.partitionBy(*METRIC_KEYS).orderBy(F.col("pos").desc())
    return (
        targets.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*METRIC_KEYS, "pos", "ts", "value", "rank")
    )
