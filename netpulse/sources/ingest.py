"""Landing jobs: the current-lines table, its quarantine and per-file quality figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.columns import SERIES, TEXT_FIELDS
from netpulse.functions.parsing import is_blank_text, with_event_time, with_plain_numbers
from netpulse.sources.measurements import RAW_COLUMNS, file_catalog, read_all

CURRENT_COLUMNS = RAW_COLUMNS + ["uploaded_at"]
KEY = ["file_id", "source_row"]


def current_lines(raw: DataFrame) -> DataFrame:
    """Drop superseded files and keep one copy of each (file_id, source_row).

    ``raw`` is ``read_all``'s output. Copies collapse in the map-side half of the
    aggregate, so even a line repeated millions of times costs one row per task.
    """
    return raw.where(~F.col("superseded")).dropDuplicates(KEY).select(*CURRENT_COLUMNS)


def ingest_measurement_files(readings: DataFrame, files: DataFrame, cells: DataFrame) -> DataFrame:
    """The current raw-lines table: one row per line of each file still in force."""
    return current_lines(read_all(readings, files, cells))


def is_blank_line() -> Column:
    """True when every text field of a line is null or empty."""
    cond = F.lit(True)
    for name in TEXT_FIELDS:
        cond = cond & is_blank_text(F.col(name))
    return cond


_METRIC_TEXT = ["speed", "latency", "packet_loss", "jitter"]


def line_status(lines: DataFrame) -> DataFrame:
    """Add ``ts`` and ``reason``: the first check a line fails, or null if usable.

    Checks in order: 'blank' (every text field null or empty), 'bad_time' (date and
    time do not parse), 'no_metric' (no network metric parses; head count does not
    count).
    """
    staged = with_plain_numbers(lines, {f"_num_{c}": c for c in _METRIC_TEXT})
    no_metric = F.lit(True)
    for c in _METRIC_TEXT:
        no_metric = no_metric & F.col(f"_num_{c}").isNull()
    staged = staged.withColumn("_blank", is_blank_line()).withColumn("_no_metric", no_metric)
    staged = with_event_time(staged, "tanggal", "jam")
    return staged.withColumn(
        "reason",
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("_no_metric"), F.lit("no_metric")),
    ).drop("_blank", "_no_metric", *[f"_num_{c}" for c in _METRIC_TEXT])


def raw_text() -> Column:
    """The line's text fields joined by ';', null written as empty."""
    return F.concat_ws(";", *[F.coalesce(F.col(n), F.lit("")) for n in TEXT_FIELDS])


def quarantine_bad_lines(current: DataFrame) -> DataFrame:
    """Every current line that cannot enter a series, with the first reason it fails."""
    return (
        line_status(current)
        .where(F.col("reason").isNotNull())
        .select("file_id", "source_row", "site_code", "reason", raw_text().alias("raw_text"))
    )


def file_quality_report(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per uploaded file: lines read, repeats, blank, unparseable and usable lines.

    ``raw`` is ``read_all``'s output (superseded files and repeats included). Counts
    over distinct lines use the quarantine reasons, so blank + bad_time +
    no_metric + usable = distinct_lines.
    """
    per_line = (
        raw.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in TEXT_FIELDS],
        )
    )
    status = line_status(per_line)
    per_file = status.groupBy("file_id").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("reason") == "blank").alias("blank"),
        F.count_if(F.col("reason") == "bad_time").alias("bad_time"),
        F.count_if(F.col("reason") == "no_metric").alias("no_metric"),
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.min(F.when(F.col("reason").isNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("reason").isNull(), F.col("ts"))).alias("last_ts"),
    )
    catalog = file_catalog(files).select("file_id", "site_code", "superseded")
    zero = F.lit(0).cast("bigint")
    return catalog.join(per_file, "file_id", "left").select(
        "file_id",
        "site_code",
        F.coalesce(F.col("lines").cast("bigint"), zero).alias("lines"),
        F.coalesce("distinct_lines", zero).alias("distinct_lines"),
        F.coalesce("blank", zero).alias("blank"),
        F.coalesce("bad_time", zero).alias("bad_time"),
        F.coalesce("no_metric", zero).alias("no_metric"),
        F.coalesce("usable", zero).alias("usable"),
        "first_ts",
        "last_ts",
        "superseded",
    )


def series_catalog(current: DataFrame) -> DataFrame:
    """Every measurement series with its files, usable lines and time coverage."""
    status = line_status(current)
    usable_ts = F.when(F.col("reason").isNull(), F.col("ts"))
    return status.groupBy(*SERIES).agg(
        F.countDistinct("file_id").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.min(usable_ts).alias("first_ts"),
        F.max(usable_ts).alias("last_ts"),
        F.countDistinct(F.to_date(usable_ts)).alias("days"),
        F.countDistinct(usable_ts).alias("slots"),
    )


def late_arrival_report(readings: DataFrame, files: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Per site and measurement week: lines, late lines and the longest landing delay.

    Counts distinct text lines with a parsed time, superseded files included. The
    week starts on the Monday of the test's ISO week; a line is late when it
    landed more than ``late_hours`` after its test.
    """
    from netpulse.sources.measurements import read_delimited

    fields = read_delimited(readings, files).select("file_id", "source_row", "tanggal", "jam")
    landed = readings.groupBy(*KEY).agg(
        F.max("ingested_at").alias("ingested_at"), F.first("site_code").alias("site_code")
    )
    lines = (
        fields.dropDuplicates(KEY)
        .join(landed, KEY)
        .transform(lambda df: with_event_time(df, "tanggal", "jam"))
        .where(F.col("ts").isNotNull())
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_at")) / 3.6e9
    return (
        lines.withColumn("delay", delay)
        .withColumn("week_start", F.date_trunc("week", F.col("ts")).cast("date"))
        .groupBy("site_code", "week_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay") > late_hours).alias("late_lines"),
            F.max("delay").alias("max_delay_hours"),
            F.countDistinct("file_id").alias("files"),
        )
    )
