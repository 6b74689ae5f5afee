"""Incidents of internet providers, joined from the alerts of all their sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.operators.alerts import WATCHED

# The distance between the usual test slots 9, 13 and 17.
QUIET_HOURS = 4


def provider_incidents(alerts: DataFrame, rows: DataFrame, sites: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Runs of a provider's alerts that are at most ``quiet_hours`` apart, with the sites alerting and measured in them.

    ``alerts`` are health alerts of ``rows``, the measured values behind them. The provider is the site's ``isp_name``,
    trimmed and in lower case; sites without one are left out. An alert's time is the start of its slot hour at
    the site, in UTC. A site counts as measured if it has a latency or packet loss in an hour from the first
    to the last alert. The session's time zone plays no part.
    """
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    tested = rows.where(" OR ".join(f"{m} IS NOT NULL" for m in WATCHED)).groupBy("site_code", hour.alias("slot")).agg(F.lit(0).cast("long").alias("alerts"))
    slot = F.timestamp_add("HOUR", F.col("hour"), F.col("slot_date").cast("timestamp_ntz"))
    alerted = alerts.groupBy("site_code", slot.alias("slot")).agg(F.count(F.lit(1)).alias("alerts"))
    visits = tested.union(alerted).groupBy("site_code", "slot").agg(F.sum("alerts").alias("alerts"))

    provider = F.lower(F.trim("isp_name"))
    known = sites.select("site_code", provider.alias("provider"), "time_zone").where("provider != ''")
    utc = F.convert_timezone(F.col("time_zone"), F.lit("UTC"), F.col("slot"))
    visits = visits.join(known, "site_code").select("provider", "site_code", utc.alias("time"), "alerts")

    # One row per provider and hour: the windows are bounded by the calendar, however many sites a provider has.
    times = visits.groupBy("provider", "time").agg((F.sum("alerts") > 0).alias("alerted"))
    in_order = Window.partitionBy("provider").orderBy("time")
    alert_time = F.when(F.col("alerted"), F.col("time"))
    times = times.withColumn("before", F.max(alert_time).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    new = F.col("alerted") & (F.col("before").isNull() | (F.col("time") > F.timestamp_add("HOUR", F.lit(quiet_hours), F.col("before"))))
    times = times.withColumn("started_at", F.max(F.when(new, F.col("time"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    times = times.withColumn("ended_at", F.max(alert_time).over(Window.partitionBy("provider", "started_at")))
    inside = times.where("time BETWEEN started_at AND ended_at").select("provider", "time", "started_at", "ended_at")
    return visits.join(inside, ["provider", "time"]).groupBy("provider", "started_at", "ended_at").agg(
        F.sum("alerts").alias("alerts"),
        F.countDistinct(F.when(F.col("alerts") > 0, F.col("site_code"))).alias("alerting_sites"),
        F.countDistinct("site_code").alias("measured_sites"),
    )
