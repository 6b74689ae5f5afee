"""Cleaning: from current raw lines to gap-filled, time-ordered series rows.

All per-series work runs in windows partitioned by the series key, so the
whole chain shuffles once on (site_code, probe_code, direction) and every later
window or aggregate on the series (or series and metric) reuses that layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.columns import FILLED, METRICS, SERIES
from netpulse.functions.parsing import with_event_time, with_plain_numbers
from netpulse.operators import ordering
from netpulse.sources.ingest import is_blank_line

LINE_KEY = ["file_id", "source_row"]
TIDY_COLUMNS = [
    "file_id",
    "source_row",
    "site_code",
    "probe_code",
    "direction",
    "ts",
    "upload",
    "download",
    "latency",
    "packet_loss",
    "jitter",
    "occupancy",
]
INDEXED_COLUMNS = SERIES + ["pos", "ts", "file_id", "source_row"] + FILLED
FILLED_COLUMNS = SERIES + ["pos", "ts"] + FILLED
CLEAN_COLUMNS = FILLED_COLUMNS + ["hour", "dow"]


def series_window(order: str | list[str] = "pos") -> Window:
    """Rows of one series in ``order``."""
    cols = [order] if isinstance(order, str) else order
    return Window.partitionBy(*SERIES).orderBy(*cols)


def drop_blank_rows(lines: DataFrame) -> DataFrame:
    """Remove lines whose every text field is null or empty; lineage does not count."""
    return lines.where(~is_blank_line())


def parse_event_time(lines: DataFrame) -> DataFrame:
    """Add ``ts``: the line's date and time as one zone-free timestamp, or null."""
    return with_event_time(lines, "tanggal", "jam")


def tidy_columns(lines: DataFrame) -> DataFrame:
    """Canonical columns: ``ts`` for date, time and weekday; metrics under their names.

    The speed field becomes ``upload`` or ``download`` by the file's direction (the
    other stays null) and the head count becomes ``occupancy``. Values stay text.
    """
    timed = parse_event_time(lines)
    return timed.select(
        *LINE_KEY,
        *SERIES[:2],
        "direction",
        "ts",
        F.when(F.col("direction") == "upload", F.col("speed")).alias("upload"),
        F.when(F.col("direction") == "download", F.col("speed")).alias("download"),
        "latency",
        "packet_loss",
        "jitter",
        F.col("sit_person").alias("occupancy"),
    )


def coerce_numeric(tidy: DataFrame) -> DataFrame:
    """Parse the five metrics and occupancy from text into doubles (see ``with_plain_numbers``)."""
    parsed = with_plain_numbers(tidy, {f"_{c}": c for c in FILLED})
    return parsed.drop(*FILLED).withColumnsRenamed({f"_{c}": c for c in FILLED})


def index_by_time(numeric: DataFrame) -> DataFrame:
    """Drop rows without a time and number each series densely by (ts, file_id, source_row).

    Rows that share a timestamp all stay, each with its own position.
    """
    timed = numeric.where(F.col("ts").isNotNull())
    pos = F.row_number().over(series_window(["ts", "file_id", "source_row"]))
    return timed.withColumn("pos", pos.cast("bigint")).select(*INDEXED_COLUMNS)


def drop_metricless_rows(indexed: DataFrame) -> DataFrame:
    """Drop rows with no network metric (occupancy does not count); renumber positions."""
    has_metric = F.lit(False)
    for m in METRICS:
        has_metric = has_metric | F.col(m).isNotNull()
    kept = indexed.where(has_metric)
    pos = F.row_number().over(series_window(["pos"]))
    return kept.withColumn("pos", pos.cast("bigint")).select(*INDEXED_COLUMNS)


def _neighbours(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add, per column, the nearest known (value, pos) before and after each row.

    All neighbour expressions share one window specification and are added in
    a single projection, so the series is sorted and scanned once.
    """
    w = series_window("pos")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    exprs = []
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("v"), F.col("pos").alias("p")))
        exprs.append(F.last(known, ignorenulls=True).over(before).alias(f"_prev_{c}"))
        nxt = F.expr(
            f"lead(CASE WHEN `{c}` IS NOT NULL THEN named_struct('v', `{c}`, 'p', pos) END) IGNORE NULLS"
        ).over(w)
        exprs.append(nxt.alias(f"_next_{c}"))
    return df.select("*", *exprs)


def _interpolated(c: str) -> Column:
    a, pa = F.col(f"_prev_{c}.v"), F.col(f"_prev_{c}.p")
    b, pb = F.col(f"_next_{c}.v"), F.col(f"_next_{c}.p")
    return a + (b - a) * (F.col("pos") - pa) / (pb - pa)


def interpolate_gaps(df: DataFrame, cols: list[str] = FILLED) -> DataFrame:
    """Fill interior nulls linearly by row position between the nearest known values.

    Leading and trailing nulls, and columns null throughout a series, stay null.
    """
    staged = _neighbours(df, cols)
    for c in cols:
        staged = staged.withColumn(
            c,
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(F.col(f"_prev_{c}").isNotNull() & F.col(f"_next_{c}").isNotNull(), _interpolated(c)),
        )
    return staged.drop(*[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def fill_edges(df: DataFrame, cols: list[str] = FILLED) -> DataFrame:
    """Fill remaining nulls forward from the last known value, then backward from the first."""
    staged = _neighbours(df, cols)
    for c in cols:
        staged = staged.withColumn(
            c, F.coalesce(F.col(c), F.col(f"_prev_{c}.v"), F.col(f"_next_{c}.v"))
        )
    return staged.drop(*[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def _fill_from_neighbours(staged: DataFrame, cols: list[str]) -> DataFrame:
    filled = {
        c: F.when(F.col(c).isNotNull(), F.col(c))
        .when(F.col(f"_prev_{c}").isNotNull() & F.col(f"_next_{c}").isNotNull(), _interpolated(c))
        .otherwise(F.coalesce(F.col(f"_prev_{c}.v"), F.col(f"_next_{c}.v")))
        for c in cols
    }
    return staged.withColumns(filled).drop(*[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def fill_gaps(df: DataFrame, cols: list[str] = FILLED) -> DataFrame:
    """``interpolate_gaps`` then ``fill_edges`` in a single window pass."""
    return _fill_from_neighbours(_neighbours(df, cols), cols)


def repair_non_finite(
    df: DataFrame, cols: list[str] = ("latency", "packet_loss", "jitter", "occupancy")
) -> DataFrame:
    """Replace nulls by the series mean of the column, or by 0 if it has no value."""
    w = Window.partitionBy(*SERIES)
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.avg(c).over(w), F.lit(0.0)))
    return out


def calendar_features(df: DataFrame) -> DataFrame:
    """Add ``hour`` (0-23, minutes ignored) and ``dow`` (ISO weekday, Monday 1) from ``ts``."""
    return df.withColumn("hour", F.hour("ts")).withColumn("dow", F.weekday("ts") + 1)


def parsed_lines(current: DataFrame) -> DataFrame:
    """Current lines through drop_blank_rows, tidy_columns and coerce_numeric, each line by itself."""
    return coerce_numeric(tidy_columns(drop_blank_rows(current)))


def indexed_lines(current: DataFrame) -> DataFrame:
    """Current lines through drop_blank_rows, tidy_columns, coerce_numeric and index_by_time."""
    return index_by_time(parsed_lines(current))


def clean_parsed(parsed: DataFrame) -> DataFrame:
    """The rest of ``clean_measurements``, from ``parsed_lines``."""
    kept = drop_metricless_rows(index_by_time(parsed))
    return calendar_features(fill_gaps(kept).select(*FILLED_COLUMNS)).select(*CLEAN_COLUMNS)


def clean_measurements(current: DataFrame, split_series: bool = False) -> DataFrame:
    """The whole clean of current lines: one gap-filled, time-ordered row per kept line.

    Positions are assigned after metricless rows are dropped, so dropped lines
    never widen a gap. With ``split_series`` each series is processed in
    calendar-week chunks stitched together (see ``netpulse.operators.ordering``),
    so a series holding a large share of all rows does not land in one task;
    the result is the same.
    """
    if not split_series:
        return clean_parsed(parsed_lines(current))
    has_metric = F.lit(False)
    for m in METRICS:
        has_metric = has_metric | F.col(m).isNotNull()
    rows = parsed_lines(current).where(F.col("ts").isNotNull() & has_metric).select(
        *SERIES, "ts", "file_id", "source_row", *FILLED
    )
    staged = ordering.chunked_positions_and_neighbours(rows, SERIES, ["ts", "file_id", "source_row"], FILLED)
    filled = _fill_from_neighbours(staged, FILLED).select(*FILLED_COLUMNS)
    return calendar_features(filled).select(*CLEAN_COLUMNS)
