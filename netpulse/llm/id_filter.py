"""A filter of fixed size that tells which ids a table may hold, so that other rows needn't be moved to join it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from netpulse.session import ship_package

BITS = 1 << 26  # 8 MB
BUCKET_BITS = 1 << 15


def may_hold(ids: DataFrame, column: str = "doc_id") -> Column:
    """True for rows whose ``column`` stands in ``ids``, and for a few others.

    With up to some ten million ids, most others are told apart. With very many more, most rows pass, which
    costs time but no row is ever missed. A null id never passes.
    """
    ship_package()
    spot = F.pmod(F.xxhash64(column), F.lit(BITS)) + 1
    marked = ids.where(F.col(column).isNotNull()).select(F.bitmap_bucket_number(spot).alias("bucket"), F.bitmap_bit_position(spot).alias("bit"))
    # An id that stands in many rows counts once. Rows of a bucket meet before bits are set, so only spots are shuffled.
    built = marked.distinct().repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bits = np.zeros(BITS // 8, np.uint8)
    for r in built:
        start = (r["bucket"] - 1) * BUCKET_BITS // 8
        bits[start : start + BUCKET_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    sent = ids.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def passes(spots: pa.Array) -> pa.Array:
        at = spots.to_numpy(zero_copy_only=False) - 1
        return pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return F.col(column).isNotNull() & passes(spot)
