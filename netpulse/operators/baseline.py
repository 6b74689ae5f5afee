"""Seasonal-naive forecasts: the last season of values, repeated.

A cheap, exact baseline that every forecast-consuming operator (scores,
diagnostics, bounds, reports) accepts in place of a fitted model's output.
With ``season = 3`` (three daily slots) step j repeats the value at position
``n - 3 + ((j - 1) mod 3) + 1`` (at least 1) of the series metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, SERIES


def _source_pos(last: Column, step: Column, season: int) -> Column:
    return F.greatest(F.lit(1), last - season + F.pmod(step - 1, F.lit(season)) + 1)


def holdout_pairs(split: DataFrame, season: int = 3, column: str = "treated") -> DataFrame:
    """Holdout rows paired with the seasonal-naive forecast from the training rows.

    ``split`` is a treated (and optionally scaled) frame from ``split_holdout``.
    Step j = pos - n_train. The forecast at step j is the training value at
    ``max(1, n_train - season + ((j - 1) mod season) + 1)``; a series metric without
    training rows has no pairs. Adds ``step``, ``actual`` and ``predicted`` (and the
    ``_scaled`` pair when ``scaled`` is present). Runs as window aggregates over
    the series metric, so it needs no join.
    """
    w = Window.partitionBy(*METRIC_KEYS)
    t = F.col("n_train")
    staged = split
    value_cols = [column] + (["scaled"] if "scaled" in split.columns else [])
    for c in value_cols:
        for k in range(season):
            src = F.greatest(F.lit(1), t - season + k + 1)
            staged = staged.withColumn(
                f"_last_{c}_{k}", F.max(F.when(F.col("pos") == src, F.col(c))).over(w)
            )
    hold = staged.where(~F.col("is_train") & (t >= 1)).withColumn(
        "step", (F.col("pos") - t).cast("int")
    )
    slot = F.pmod(F.col("step") - 1, F.lit(season))
    out = hold.withColumn("actual", F.col(column)).withColumn(
        "predicted", F.element_at(F.array(*[F.col(f"_last_{column}_{k}") for k in range(season)]), slot + 1)
    )
    if "scaled" in split.columns:
        out = out.withColumn("actual_scaled", F.col("scaled")).withColumn(
            "predicted_scaled",
            F.element_at(F.array(*[F.col(f"_last_scaled_{k}") for k in range(season)]), slot + 1),
        )
    drop = [f"_last_{c}_{k}" for c in value_cols for k in range(season)]
    return out.drop(*drop)


def future_naive(values: DataFrame, grid: DataFrame, season: int = 3, column: str = "treated") -> DataFrame:
    """Seasonal-naive forecast of every series metric at every future grid step.

    ``values`` holds (series metric, pos, ``column``); ``grid`` holds (series, step, ts).
    Only the last ``season`` rows of each series metric are joined to the grid.
    """
    w = Window.partitionBy(*METRIC_KEYS)
    tail = (
        values.withColumn("_n", F.max("pos").over(w))
        .where(F.col("pos") > F.col("_n") - season)
        .select(*METRIC_KEYS, "pos", "_n", F.col(column).alias("predicted"))
    )
    metrics = tail.select(*METRIC_KEYS, "_n").distinct()
    wanted = grid.join(metrics, SERIES).withColumn("pos", _source_pos(F.col("_n"), F.col("step"), season))
    return wanted.join(tail.drop("_n"), METRIC_KEYS + ["pos"], "left").drop("_n", "pos")
