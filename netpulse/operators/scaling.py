"""Min-max scaling of targets and regressors, kept as parameters so it can be undone.

A zero range counts as 1, so a constant maps to the low end of the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, REGRESSORS, SERIES

TARGET_LO, TARGET_HI = 0.1, 0.9


def _range(lo: Column, hi: Column) -> Column:
    r = hi - lo
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def scale_target(treated: DataFrame, column: str = "treated") -> DataFrame:
    """Scale each series metric into [0.1, 0.9]; adds ``scaled``, ``data_min``, ``data_max``."""
    w = Window.partitionBy(*METRIC_KEYS)
    staged = treated.withColumn("data_min", F.min(column).over(w)).withColumn(
        "data_max", F.max(column).over(w)
    )
    span = _range(F.col("data_min"), F.col("data_max"))
    scaled = TARGET_LO + (TARGET_HI - TARGET_LO) * (F.col(column) - F.col("data_min")) / span
    return staged.withColumn("scaled", scaled)


def target_scaler(scaled: DataFrame) -> DataFrame:
    """One row of scaling parameters per series metric."""
    return scaled.groupBy(*METRIC_KEYS).agg(
        F.first("data_min").alias("data_min"), F.first("data_max").alias("data_max")
    )


def invert_scaler(df: DataFrame, scaler: DataFrame | None = None, column: str = "scaled", out: str = "restored") -> DataFrame:
    """Map scaled values back to original units with the series metric's parameters.

    With ``scaler`` the parameters are joined on the series metric key; otherwise
    ``df`` must carry ``data_min`` and ``data_max``. A metric without parameters
    keeps its value.
    """
    staged = df if scaler is None else df.join(scaler, METRIC_KEYS, "left")
    span = _range(F.col("data_min"), F.col("data_max"))
    restored = F.col("data_min") + (F.col(column) - TARGET_LO) * span / (TARGET_HI - TARGET_LO)
    out_df = staged.withColumn(out, F.coalesce(restored, F.col(column)))
    return out_df if scaler is None else out_df.drop("data_min", "data_max")


def scale_regressors(history: DataFrame, cols: list[str] = REGRESSORS) -> DataFrame:
    """Scale each series' regressors into [0, 1] by their historical min and max."""
    w = Window.partitionBy(*SERIES)
    out = history
    for c in cols:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        out = out.withColumn(f"_lo_{c}", lo).withColumn(f"_hi_{c}", hi)
    for c in cols:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        out = out.withColumn(c, (F.col(c) - lo) / _range(lo, hi))
    return out.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def regressor_scaler(history: DataFrame, cols: list[str] = REGRESSORS) -> DataFrame:
    """Per series: min and max of each regressor over history."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return history.groupBy(*SERIES).agg(*aggs)


def apply_scaler(future: DataFrame, scaler: DataFrame, cols: list[str] = REGRESSORS) -> DataFrame:
    """Scale future regressors with history's parameters; values may leave [0, 1]."""
    joined = future.join(scaler, SERIES, "left")
    for c in cols:
        lo, hi = F.col(f"min_{c}"), F.col(f"max_{c}")
        joined = joined.withColumn(c, (F.col(c) - lo) / _range(lo, hi))
    return joined.drop(*[f"min_{c}" for c in cols], *[f"max_{c}" for c in cols])
