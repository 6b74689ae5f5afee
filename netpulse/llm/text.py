"""Column expressions and Arrow helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"


def whole(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """Words between runs of ASCII white space; an empty array for null or blank texts."""
    trimmed = F.btrim(whole(text), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def boxed(docs: DataFrame, *needed: str) -> DataFrame:
    """All columns of ``docs`` in one struct, so that added columns can't clash, and ``needed`` beside it."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("boxed_row"), *needed)


def unboxed(step: DataFrame, added: list[str]) -> DataFrame:
    """The boxed columns again, and ``added``, which replace boxed columns of the same name."""
    own = [c for c in step.schema["boxed_row"].dataType.names if c.lower() not in added]
    return step.select(*[F.col("boxed_row")[c].alias(c) for c in own], *added)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null rows are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def parts(offsets: np.ndarray, size: int = 1 << 20):
    """Row ranges ``(first, last)`` of about ``size`` bytes each; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last
