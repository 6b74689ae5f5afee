"""Regressors for history and for the future grid: calendar, head count, peak flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.columns import SERIES, SLOT_HOURS


def occupancy_features(clean: DataFrame) -> DataFrame:
    """Head count rounded half to even, null as 0, as ``occupancy`` and ``occupancy_total``."""
    rounded = F.coalesce(F.rint("occupancy"), F.lit(0.0)).cast("bigint")
    return clean.withColumn("occupancy", rounded).withColumn("occupancy_total", F.col("occupancy"))


def peak_flag(hour: Column, hours: Sequence[int] = SLOT_HOURS) -> Column:
    """1 when ``hour`` is a peak hour, else 0."""
    return F.coalesce(hour.isin(*hours), F.lit(False)).cast("int")


def peak_hour_flag(clean: DataFrame, hours: Sequence[int] = SLOT_HOURS) -> DataFrame:
    """Add ``is_peak``: 1 at hours 9, 13 and 17, whatever slots the series uses."""
    return clean.withColumn("is_peak", peak_flag(F.col("hour"), hours))


def history_regressors(clean: DataFrame) -> DataFrame:
    """The five regressors of every history row, as doubles, in model order."""
    occ = occupancy_features(clean)
    return occ.select(
        *SERIES,
        "pos",
        F.col("dow").cast("double").alias("dow"),
        F.col("hour").cast("double").alias("hour"),
        F.col("occupancy").cast("double").alias("occupancy"),
        peak_flag(F.col("hour")).cast("double").alias("is_peak"),
        F.col("occupancy_total").cast("double").alias("occupancy_total"),
    )


def future_grid(
    anchors: DataFrame,
    days: int | Column = 2,
    hours: Sequence[int] | Column = SLOT_HOURS,
    anchor_col: str = "last_ts",
) -> DataFrame:
    """One row per future slot: each hour on each of the ``days`` dates after the anchor.

    The rest of the anchor's own day is skipped and weekends are included. ``step``
    numbers the slots by day, then by hour in the given order. ``days`` and
    ``hours`` may be columns of ``anchors`` (one grid per request).
    """
    days_col = days if isinstance(days, Column) else F.lit(days)
    hours_col = hours if isinstance(hours, Column) else F.array(*[F.lit(h) for h in hours])
    staged = anchors.withColumn("_hours", hours_col).withColumn("_nh", F.size("_hours"))
    staged = staged.withColumn("_day", F.explode(F.sequence(F.lit(1), days_col.cast("int"))))
    staged = staged.select("*", F.posexplode("_hours").alias("_hi", "_h"))
    slot_date = F.date_add(F.to_date(F.col(anchor_col)), F.col("_day"))
    ts = F.make_timestamp_ntz(
        F.year(slot_date), F.month(slot_date), F.dayofmonth(slot_date), F.col("_h"), F.lit(0), F.lit(0)
    )
    step = (F.col("_day") - 1) * F.col("_nh") + F.col("_hi") + 1
    return staged.withColumn("step", step.cast("int")).withColumn("ts", ts).drop(
        "_hours", "_nh", "_day", "_hi", "_h"
    )


def hourly_profile_lookup(grid: DataFrame, clean: DataFrame) -> DataFrame:
    """Future head count per slot: mean rounded head count at that hour, else overall.

    Rounded half to even. Written as two aggregates and an equi-join, so the
    history is scanned once whatever the number of slots.
    """
    occ = occupancy_features(clean)
    by_hour = occ.groupBy(*SERIES, "hour").agg(F.avg("occupancy").alias("_hour_mean"))
    overall = occ.groupBy(*SERIES).agg(F.avg("occupancy").alias("_all_mean"))
    staged = grid.withColumn("hour", F.hour("ts"))
    joined = staged.join(by_hour, SERIES + ["hour"], "left").join(overall, SERIES, "left")
    occupancy = F.rint(F.coalesce(F.col("_hour_mean"), F.col("_all_mean"), F.lit(0.0))).cast("bigint")
    return joined.withColumn("occupancy", occupancy).drop("_hour_mean", "_all_mean")


def future_regressors(grid: DataFrame, clean: DataFrame) -> DataFrame:
    """The five regressors for every future slot, as doubles, in the order of history."""
    looked = hourly_profile_lookup(grid, clean)
    return looked.select(
        *[c for c in grid.columns],
        (F.weekday("ts") + 1).cast("double").alias("dow"),
        F.col("hour").cast("double").alias("hour"),
        F.col("occupancy").cast("double").alias("occupancy"),
        peak_flag(F.col("hour")).cast("double").alias("is_peak"),
        F.col("occupancy").cast("double").alias("occupancy_total"),
    )

