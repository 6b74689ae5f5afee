"""Interleave the documents of many sources so that every stretch of the corpus has the target mixture.

Each source's documents are shuffled and cut into blocks. Time runs in slots of one block each. The
i-th block of a source with share w may run from its release at i / w and must be done by its deadline
at (i + 1) / w. Running the released block with the earliest deadline in each slot keeps every source
within one block of its target at any time (proportional fairness).

One slot depends on those before it, so the schedule is worked out in one place, block by block, and
written as a table in parts. Only one entry per source is kept meanwhile. All documents then get their
slot by a join with that table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from netpulse.llm.text import boxed, unboxed
from netpulse.session import new_table_path, write_table
from netpulse.sources.tables import table

WRITTEN_BLOCKS = 1 << 20
SCHEDULE = pa.schema([("component", pa.string()), *[(c, pa.int64()) for c in ("block", "slot", "release", "deadline")]])


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int, int, int, int]]:
    """``component``, ``block``, ``slot``, ``release`` and ``deadline`` of every block, slot by slot.

    ``blocks`` has the number of blocks of each source; one without blocks leaves its slots empty.
    """
    # Whole numbers in the same proportions, so that no release or deadline is rounded the wrong way.
    unit = max((Fraction(w).denominator for w in weights.values()), default=1)
    parts = {k: int(Fraction(w) * unit) for k, w in weights.items()}
    whole = sum(parts.values())
    waiting, ready, slot = [(0, k, 0) for k in sorted(blocks) if blocks[k]], [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, k, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * whole // parts[k]), k, block, release))
        deadline, k, block, release = heapq.heappop(ready)
        yield k, block, slot, release, deadline
        if block + 1 < blocks[k]:
            heapq.heappush(waiting, ((block + 1) * whole // parts[k], k, block + 1))
        slot += 1


def written_schedule(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float]) -> DataFrame:
    """The schedule as a table; an empty one without blocks."""
    path, rows = new_table_path(spark, "mixture_schedule"), schedule(blocks, weights)
    part = list(islice(rows, WRITTEN_BLOCKS))
    while True:
        columns = zip(*part) if part else [[]] * len(SCHEDULE)
        written = write_table(spark.createDataFrame(pa.table([*map(list, columns)], schema=SCHEDULE)), path, "append")
        if not (part := list(islice(rows, WRITTEN_BLOCKS))):
            return written


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 64, flatten: float = 0.5) -> DataFrame:
    """Add ``component``, ``block``, ``slot``, ``release``, ``deadline`` and ``block_row`` to every row of ``docs``.

    Reading the rows by (slot, block_row) gives the mixture. ``weights`` names sources and their relative
    weights (positive); all other sources together get the smallest weight given, divided as without
    ``weights``. Every source is scheduled by its own weight, and ``component`` is its name.
    Without ``weights``, a source weighs its number of rows to the power ``flatten``, so small sources come
    more often than their size says. No row is dropped or repeated: once a source has run out, its slots
    are empty and the others go on in their proportions. A null source counts as an empty name. The order
    within a source is a fixed shuffle by ``doc_id``; rows that share it keep together. An empty table stays empty.
    """
    spark, source = docs.sparkSession, F.coalesce("source", F.lit(""))
    sizes = {r["source"]: r["n"] for r in docs.groupBy(source.alias("source")).agg(F.count("*").alias("n")).collect()}
    given, own_weights = weights or {}, {k: float(n**flatten) for k, n in sizes.items()}
    if given and min(given.values()) <= 0:
        raise ValueError("weights must be positive")
    rest = {k: w for k, w in own_weights.items() if k not in given}
    scale = min(given.values()) / sum(rest.values()) if given and rest else 1.0
    weights = {k: float(w) for k, w in given.items()} | {k: w * scale for k, w in rest.items()}
    # A large source is numbered in parts by hash, each on its own; the parts' sizes then give the offsets.
    n_parts = int(sum(sizes.values()) ** 0.5) + 1
    spot = F.xxhash64("doc_id")
    step = boxed(docs, "doc_id", source.alias("component")).withColumns({"mix_part": F.pmod(spot, F.lit(n_parts)), "mix_spot": spot})
    counts = step.groupBy("component", "mix_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("component").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("component", "mix_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("mix_before"))
    own = Window.partitionBy("component", "mix_part").orderBy("mix_spot", "doc_id")
    number = F.col("mix_before") + F.row_number().over(own) - 1
    step = step.join(offsets, ["component", "mix_part"]).withColumn("mix_number", number).withColumn("block", F.floor(F.col("mix_number") / block_rows))
    blocks = {k: -(-n // block_rows) for k, n in sizes.items()}
    one = written_schedule(spark, blocks, weights).select("component", "block", *[F.col(c).alias(f"one_{c}") for c in ("slot", "release", "deadline")])
    step = step.join(one, ["component", "block"]).select(
        "boxed_row", "component", "block", *[F.col(f"one_{c}").alias(c) for c in ("slot", "release", "deadline")],
        F.pmod("mix_number", F.lit(block_rows)).alias("block_row"),
    )
    return unboxed(step, ADDED)


ADDED = ["component", "block", "slot", "release", "deadline", "block_row"]


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, unchanged, sorted into the mixture.

    Only ids and sources are numbered; whole rows then get their places and are sorted. Rows that share
    an id take its first place, and rows without one come first.
    """
    places = mix(docs.select("doc_id", "source"), **options).groupBy("doc_id").agg(F.min(F.struct("slot", "block_row")).alias("place"))
    step = boxed(docs, "doc_id").join(places, "doc_id", "left")
    return step.orderBy("place").select("boxed_row.*")


def written_order() -> Column:
    """A number by which the rows of a table, as read from its files, sort into the order they were written in.

    Spark reads files in any order, but numbers them as it writes them; the row's number within its file follows.
    """
    file = F.regexp_extract(F.col("_metadata.file_name"), "^part-([0-9]+)", 1).cast("long")
    return F.shiftleft(file, 40) + F.col("_metadata.row_index")


def mixture_schedule(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document of the corpus in the mixture of its sources."""
    return mix(table(spark, base, "documents").select("doc_id", "source"))
