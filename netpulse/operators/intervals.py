"""Ranges around stored forecasts, from the errors of the run that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, METRICS, SERIES

# Measured values this far beyond a bound still lie inside.
EQUAL = 1e-9


def forecast_intervals(forecasts: DataFrame, rows: DataFrame, percent: int = 90) -> DataFrame:
    """Every future point with the range that should hold ``percent`` of all tests, and how many tests it held.

    The margin is an absolute error of the run's own holdout for the metric: of n errors in order, the one at
    ``percent`` of n + 1, rounded up. Too few errors give no margin, and then no bounds. ``rows`` are measured
    values; the tests of a point are those of its series metric on its date and in its clock hour. Points
    without a prediction are left out, and points stored twice count once.
    """
    points = forecasts.dropDuplicates(["run_id", "metric", "phase", "step"])
    errors = points.where("phase = 'holdout'").select("run_id", "metric", F.abs(F.col("actual") - F.col("predicted")).alias("margin")).where("margin IS NOT NULL")
    run = Window.partitionBy("run_id", "metric")
    ranked = errors.select("*", F.row_number().over(run.orderBy("margin")).alias("rank"), F.count(F.lit(1)).over(run).alias("n"))
    margins = ranked.where(f"rank = ({percent} * (n + 1) + 99) DIV 100").select("run_id", "metric", "margin")

    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("slot")
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]))
    tests = rows.select(*SERIES, hour, values).where("value IS NOT NULL")
    own = ["run_id", *METRIC_KEYS, "step", "ts", "predicted"]
    future = points.where("phase = 'future' AND predicted IS NOT NULL").select(*own, hour).join(margins, ["run_id", "metric"], "left")
    bounds = {"lower": F.col("predicted") - F.col("margin"), "upper": F.col("predicted") + F.col("margin")}
    matched = future.withColumns(bounds).join(tests, [*METRIC_KEYS, "slot"], "left")
    inside = F.count_if(F.col("value").between(F.col("lower") - EQUAL, F.col("upper") + EQUAL))
    counted = matched.groupBy(*own, "lower", "upper").agg(F.count("value").alias("tests"), inside.alias("inside"))
    return counted.withColumn("inside", F.when(F.col("lower").isNotNull(), F.col("inside")))
