"""Stored summaries of each day's values, from which percentiles of any longer period follow.

A summary is a quantile sketch. Sketches can be merged, so a month is answered from its days' summaries
alone, and new files only renew the days they have tests on. The store keeps every renewal as a version of
its own; the latest one of a site, metric and day counts. A version that is written again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.columns import METRICS
from netpulse.functions.stats import SKETCH_SIZE, sketch_quantiles

DAY = ["site_code", "metric", "day"]
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
STORED = "site_code string, metric string, day date, n bigint, sketch binary, version int"


def site_values(rows: DataFrame) -> DataFrame:
    """``site_code``, ``metric``, ``day`` and ``value`` for every value of ``rows`` that isn't null."""
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]))
    return rows.select("site_code", F.to_date("ts").alias("day"), pairs).where(F.col("value").isNotNull())


def touched_days(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``site_code`` and ``day`` of all tests in ``files`` (``file_id``, ``replaces_file_id``) and in the files they replace.

    ``lines`` are all lines with ``file_id``, ``site_code`` and ``ts``, replaced ones included.
    """
    changed = files.select(F.explode(F.array("file_id", "replaces_file_id")).alias("file_id")).where(F.col("file_id").isNotNull())
    tests = lines.join(changed.distinct(), "file_id", "left_semi").where(F.col("ts").isNotNull())
    return tests.select("site_code", F.to_date("ts").alias("day")).distinct()


def renew_summaries(path: str, rows: DataFrame, version: int, days: DataFrame | None = None) -> None:
    """Write one summary per site, metric and day of ``rows`` as ``version`` of the store at ``path``.

    ``rows`` are the measured values now in force. With ``days`` (``site_code``, ``day``), only those days
    are renewed; one that has no values any more gets an empty summary.
    """
    values = site_values(rows)
    if days is not None:
        values = values.join(days, ["site_code", "day"], "left_semi")
    renewed = values.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    if days is not None:
        every = days.select("site_code", "day", F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
        renewed = every.join(renewed, DAY, "left").fillna(0, ["n"])
    renewed.select(*DAY, "n", "sketch").write.mode("overwrite").parquet(f"{path}/version={version}")


def latest_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summary in force for every site, metric and day that has values."""
    stored = spark.read.schema(STORED).parquet(path)
    latest = stored.groupBy(*DAY).agg(F.max_by(F.struct("n", "sketch"), "version").alias("latest"))
    return latest.select(*DAY, "latest.*").where("n > 0")


def monthly_percentiles(summaries: DataFrame) -> DataFrame:
    """Number of values and five percentiles per site, metric and month, from daily summaries alone.

    Each percentile is a measured value whose rank is off by less than a hundredth of all values, and exact
    for up to ``SKETCH_SIZE`` of them.
    """
    months = summaries.groupBy("site_code", "metric", F.trunc("day", "month").alias("month")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return sketch_quantiles(months, PERCENTILES)
