"""Exact percentiles of groups of any size, found in passes over the data.

A percentile lies between two values of known rank. Each pass counts the values of a group in ranges,
keeps the ranges that hold a wanted rank and splits those further in the next pass. Counts are added up
before the shuffle, so a task sees at most ``RANGES`` rows of a group, however many values it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from netpulse.session import new_table_path, write_table

RANGES = 1024
# Ranges open at a time up to which they are sent to all workers; beyond, rows are joined by a shuffle.
SENT_RANGES = 100_000


def _split(values: DataFrame, open_ranges: DataFrame, sent: bool) -> DataFrame:
    """The ranges, within the open ones, that hold a wanted rank."""
    spot = F.floor((F.col("value") - F.col("least")) / (F.col("most") - F.col("least")) * RANGES)
    inside = values.join(F.broadcast(open_ranges) if sent else open_ranges, "key").where(F.col("value").between(F.col("least"), F.col("most")))
    parts = inside.groupBy("key", "least", F.least(spot, F.lit(RANGES - 1)).alias("spot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.first("below").alias("below"), F.first("ranks").alias("ranks"),
    )
    earlier = F.sum("n").over(Window.partitionBy("key", "least").orderBy("spot")) - F.col("n")
    parts = parts.withColumn("below", F.col("below") + earlier)
    held = F.filter("ranks", lambda r: (r >= F.col("below")) & (r < F.col("below") + F.col("n")))
    return parts.select("key", F.col("low").alias("least"), F.col("high").alias("most"), "below", held.alias("ranks")).where(F.size("ranks") > 0)


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str | Column, shares: Sequence[float]) -> DataFrame:
    """Per group of ``keys``, a struct ``key`` of them and ``percentiles``: one for each of ``shares``, in their order.

    Percentiles are interpolated between the values beside rank ``(n - 1) * share`` and equal those of Spark's
    own ``percentile``. Null values don't count; groups without others are left out. Null keys form a group
    like any other. Values must be finite.
    """
    spark = rows.sparkSession
    value = F.col(value) if isinstance(value, str) else value
    values = rows.select(F.struct(*keys).alias("key"), value.cast("double").alias("value")).where("value IS NOT NULL")
    place = lambda share: (F.col("n") - 1) * F.lit(float(share))
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(place(s)), F.ceil(place(s))) for s in shares])))
    whole = values.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    whole = write_table(whole, new_table_path(spark, "group_ranges"))
    ranges = whole.select("key", "least", "most", F.lit(0).cast("long").alias("below"), wanted.alias("ranks"))
    found = []
    # A range of at least two different values always splits, so every pass gets closer.
    while True:
        found.append(ranges.where(F.col("least") == F.col("most")).select("key", F.explode("ranks").alias("rank"), F.col("least").alias("value")))
        left = ranges.where(F.col("least") < F.col("most"))
        n_left = left.count()
        if not n_left:
            break
        ranges = write_table(_split(values, left, n_left <= SENT_RANGES), new_table_path(spark, "group_ranges"))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    at = ranked.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def between(share: float) -> Column:
        spot = place(share)
        low, high = F.col("at")[F.floor(spot)], F.col("at")[F.ceil(spot)]
        return F.when(low == high, low).otherwise((F.ceil(spot) - spot) * low + (spot - F.floor(spot)) * high)

    return whole.join(at, "key").select("key", F.array(*[between(s) for s in shares]).alias("percentiles"))
