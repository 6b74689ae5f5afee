"""Alerts on slots that are much worse than a series' own recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, SERIES

WATCHED = ("latency", "packet_loss")
HISTORY_DAYS = 28
EQUAL = 1e-9


def probe_health_alerts(rows: DataFrame, days: int = HISTORY_DAYS, quantile: float = 0.95) -> DataFrame:
    """Slots whose median latency or packet loss lies above the series' usual range.

    ``rows`` are measured values (series, ``ts`` and the metrics), not filled or treated; nulls are ignored.
    A slot is a date and clock hour. Its threshold is the exact ``quantile`` of all single values of the
    series metric on the ``days`` days before that date, whatever their hour; missing days never stretch
    the period, and a slot without any value in it gives no alert. Medians within ``EQUAL`` of the
    threshold count as equal to it.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in WATCHED]))
    values = rows.select(*SERIES, F.to_date("ts").alias("slot_date"), F.hour("ts").alias("hour"), pairs).where(F.col("value").isNotNull())
    # Rows of a date share their frame, so a threshold is worked out once per date.
    before = Window.partitionBy(*METRIC_KEYS).orderBy(F.unix_date("slot_date")).rangeBetween(-days, -1)
    slots = values.withColumn("threshold", F.percentile("value", F.lit(quantile)).over(before)).where(F.col("threshold").isNotNull())
    slots = slots.groupBy(*METRIC_KEYS, "slot_date", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.median("value").alias("median_value"), F.first("threshold").alias("threshold")
    )
    return slots.where(F.col("median_value") - F.col("threshold") >= EQUAL).select(*SERIES, "slot_date", "hour", "metric", "readings", "median_value", "threshold")
