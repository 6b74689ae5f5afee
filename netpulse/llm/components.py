"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from netpulse.session import new_table_path, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node in ``links`` (``a``, ``b``: long).

    Each round hangs all larger neighbours of a node onto its smallest neighbour, then does the same
    for the smaller ones, until only stars are left; the number of rounds grows with the logarithm of
    the longest path. Each round is a written table, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def save(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = write_table(df.where("high > low").distinct(), new_table_path(spark, "component_links"))
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    stars, mark = save(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    while mark[0]:
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        before = mark
        stars, mark = save(smaller)
        if mark == before:
            break
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(stars.select("low", "low").distinct())
