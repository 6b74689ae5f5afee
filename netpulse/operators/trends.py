"""How forecasts and test coverage develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, SERIES
from netpulse.functions.stats import steady_avg
from netpulse.operators.scoring import score_pairs
from netpulse.session import new_table_path, write_table


def accuracy_trend(forecasts: DataFrame) -> DataFrame:
    """Per site and month, the mean holdout score of its series and that of the latest month before with a score.

    Every series metric of a run is scored by the method its metric calls for (0 to 100, lower is better). A
    series counts once a month, with the mean over its runs and metrics. A run belongs to the month it was
    made in. Points without an actual or a predicted value are left out, and points stored twice count once.
    """
    points = forecasts.where("phase = 'holdout' AND actual IS NOT NULL AND predicted IS NOT NULL").dropDuplicates(["run_id", "metric", "step"])
    month = F.trunc("run_at", "month").alias("month")
    scores = score_pairs(points.select(*METRIC_KEYS, "run_id", month, "actual", "predicted"), [*METRIC_KEYS, "run_id", "month"])
    series = scores.groupBy(*SERIES, "month").agg(steady_avg(F.col("score")).alias("score"))
    sites = series.groupBy("site_code", "month").agg(F.count("score").alias("series"), steady_avg(F.col("score")).alias("mean_score")).where("series > 0")
    return sites.withColumn("previous_score", F.lag("mean_score").over(Window.partitionBy("site_code").orderBy("month")))


def missed_test_gaps(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Runs of regular test slots that a series missed, between its first and its last test.

    A slot is a date and clock hour. A weekday and hour are regular for a series if it was tested then in at
    least half of the ISO weeks in which it has any test. A gap ends at the next regular slot that was
    tested; tests at other times don't end it. Weeks without any file count as missed. Tested slots are
    written first, as several steps read them, so ``rows`` are read once. ``tasks`` deals the series to so many
    tasks; slots take so few bytes that adaptive execution would put too many into one.
    """
    slots = rows.select(*SERIES, F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("slot")).distinct()
    slots = slots.withColumn("week", F.date_trunc("week", "slot").cast("timestamp_ntz"))
    slots = write_table(slots, new_table_path(rows.sparkSession, "tested_slots"))
    spans = slots.groupBy(*SERIES).agg(F.countDistinct("week").alias("weeks"), F.min("slot").alias("first"), F.max("slot").alias("last"))
    # A weekday and hour are told by their distance from the start of the week.
    offset = F.timestamp_diff("HOUR", F.col("week"), F.col("slot")).cast("int")
    pairs = slots.groupBy(*SERIES, offset.alias("offset")).agg(F.count("*").alias("tested"), F.min("week").alias("week"))
    regular = pairs.join(spans, SERIES).where("2 * tested >= weeks")
    start = F.date_trunc("week", "first").cast("timestamp_ntz")
    weeks = F.explode(F.sequence(start, F.col("last"), F.expr("INTERVAL 7 DAYS")))
    expected = regular.select(*SERIES, "offset", "first", "last", weeks.alias("week")).withColumn("slot", F.timestamp_add("HOUR", F.col("offset"), F.col("week")))
    expected = expected.where("slot BETWEEN first AND last").select(*SERIES, "slot")
    tested = expected.join(slots.select(*SERIES, "slot", F.lit(1).alias("tested")), [*SERIES, "slot"], "left")
    tested = tested.repartition(tasks, *SERIES) if tasks else tested
    before = F.count("tested").over(Window.partitionBy(*SERIES).orderBy("slot"))
    return tested.withColumn("gap", before).where("tested IS NULL").groupBy(*SERIES, "gap").agg(
        F.min("slot").alias("first_missed"), F.max("slot").alias("last_missed"), F.count("*").alias("missed_slots")
    ).drop("gap")
