"""Positions and gap fills that stay balanced when one series is huge.

The plain operators in ``cleaning`` number and fill each series inside one
window partition, so a series holding a large share of all rows lands in one
task. Here each series is cut into chunks of consecutive time (calendar weeks
by default), which are deterministic and ordered like the rows. Windows run per
(series, chunk), so a hot series spreads over as many tasks as it has chunks,
and the pieces are stitched through a small table with one row per
(series, chunk):

- position = rows of the series in earlier chunks + rank inside the chunk;
- nearest known value before (after) a row = inside its chunk, else the last
  (first) known value of the series in an earlier (later) chunk.

The small table grows with series times chunks, not with rows; adaptive
execution broadcasts it when it is small, and otherwise only it is shuffled,
because the rows are already partitioned by (series, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal (a null key is a series of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _known(c: str, p: Column) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("v"), p.alias("p")))


def chunked_positions_and_neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``pos`` (1, 2, ... per ``keys`` in ``order``) and ``_prev_c`` / ``_next_c``.

    ``order`` must be a total order per series whose first column is a
    timestamp; ``chunk`` maps a row to its chunk and must not decrease along
    ``order`` (default: the calendar week of the first order column).
    """
    chunk = chunk if chunk is not None else F.date_trunc("week", F.col(order[0]))
    staged = df.withColumn(_CHUNK, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    local = staged.withColumn("_rank", F.row_number().over(w))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    exprs = []
    for c in cols:
        known = _known(c, F.col("_rank"))
        exprs.append(F.last(known, ignorenulls=True).over(before).alias(f"_in_prev_{c}"))
        exprs.append(
            F.expr(
                f"lead(CASE WHEN `{c}` IS NOT NULL THEN named_struct('v', `{c}`, 'p', _rank) END) IGNORE NULLS"
            ).over(w).alias(f"_in_next_{c}")
        )
    inner = local.select("*", *exprs)

    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        known = _known(c, F.col("_rank"))
        order_key = F.when(known.isNotNull(), F.col("_rank"))
        aggs += [F.max_by(known, order_key).alias(f"_last_{c}"), F.min_by(known, order_key).alias(f"_first_{c}")]
    pieces = staged.withColumn("_rank", F.row_number().over(w)).groupBy(*keys, _CHUNK).agg(*aggs)
    series_order = Window.partitionBy(*keys).orderBy(_CHUNK)
    pieces = pieces.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(series_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )

    def globalise(s: str) -> Column:
        return F.when(F.col(s).isNotNull(), F.struct(F.col(f"{s}.v").alias("v"), (F.col(f"{s}.p") + F.col("_offset")).alias("p")))

    pieces = pieces.select(*keys, _CHUNK, "_offset", *[globalise(f"_last_{c}").alias(f"_last_{c}") for c in cols],
                           *[globalise(f"_first_{c}").alias(f"_first_{c}") for c in cols])
    earlier = series_order.rowsBetween(Window.unboundedPreceding, -1)
    later = series_order.rowsBetween(1, Window.unboundedFollowing)
    carried = pieces.select(
        *keys,
        _CHUNK,
        "_offset",
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_prev_{c}") for c in cols],
        *[F.first(f"_first_{c}", ignorenulls=True).over(later).alias(f"_carry_next_{c}") for c in cols],
    )
    joined = _join_on(inner, carried, [*keys, _CHUNK])
    off = F.col("_offset")

    def shift(s: str) -> Column:
        return F.when(F.col(s).isNotNull(), F.struct(F.col(f"{s}.v").alias("v"), (F.col(f"{s}.p") + off).alias("p")))

    return joined.select(
        *[F.col(x) for x in df.columns],
        (off + F.col("_rank")).cast("bigint").alias("pos"),
        *[F.coalesce(shift(f"_in_prev_{c}"), F.col(f"_carry_prev_{c}")).alias(f"_prev_{c}") for c in cols],
        *[F.coalesce(shift(f"_in_next_{c}"), F.col(f"_carry_next_{c}")).alias(f"_next_{c}") for c in cols],
    )
