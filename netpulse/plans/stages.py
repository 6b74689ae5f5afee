"""Shared stages of the measurement jobs, each a lazy DataFrame over a table folder."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from netpulse.columns import METRIC_KEYS, SERIES, SLOT_HOURS
from netpulse.operators import baseline, cleaning, features, outliers, scaling, targets
from netpulse.sources import ingest, measurements
from netpulse.session import new_table_path
from netpulse.sources.tables import inputs


def raw(spark: SparkSession, base: str) -> DataFrame:
    """All landed lines with lineage, upload time and supersession."""
    t = inputs(spark, base)
    return measurements.read_all(t["readings"], t["files"], t["cells"])


_WRITTEN: dict[tuple, str] = {}


def input_marks(spark: SparkSession, base: str, names=("qos_readings", "qos_files", "workbook_cells")) -> tuple:
    """Size and modification time of input tables, so changed inputs are recomputed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
        status = path.getFileSystem(conf).getFileStatus(path)
        marks.append((name, status.getLen(), status.getModificationTime()))
    return tuple(marks)


# Bytes of input tables whose rows one task can hold in windows.
TASK_BYTES = 2 << 20


def input_size(spark: SparkSession, base: str, names: Sequence[str] = ("qos_readings", "workbook_cells")) -> int:
    """Bytes of input tables as they are stored."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet") for name in names]
    return sum(p.getFileSystem(conf).getContentSummary(p).getLength() for p in paths)


def tasks_needed(spark: SparkSession, base: str) -> int | None:
    """Tasks for windows over the input tables' rows, or None if no more are needed than run at once."""
    n = input_size(spark, base) // TASK_BYTES
    return n if n > spark.sparkContext.defaultParallelism else None


def spread(spark: SparkSession, base: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as the input tables need, if that is more than run at once.

    Windows by the same keys then reuse this layout, so a task's share doesn't grow with the input. Without it,
    adaptive execution would join shuffled parts until there are about as many as run at once.
    """
    n = tasks_needed(spark, base)
    return rows.repartition(n, *keys) if n else rows


@contextmanager
def even_tasks(spark: SparkSession, base: str) -> Iterator[None]:
    """Settings for jobs run inside: tasks read and shuffle equal small shares, however large the input tables are.

    By default a task's share grows with the input up to 128 MB of compressed rows, which a sort holds unpacked.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), input_size(spark, base) // TASK_BYTES)
    wanted = {
        "spark.sql.files.maxPartitionBytes": f"{4 * TASK_BYTES}b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{4 * TASK_BYTES}b",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialized(spark: SparkSession, base: str, name: str, build) -> DataFrame:
    """``build()`` written once per application and unchanged input, then read back.

    Downstream jobs read the written table instead of recomputing it, as they
    would read the tables a scheduled ingest and clean job leaves behind.
    """
    key = (spark.sparkContext.applicationId, base, name, input_marks(spark, base))
    path = _WRITTEN.get(key)
    if path is None:
        path = new_table_path(spark, name)
        with even_tasks(spark, base):
            build().write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def current(spark: SparkSession, base: str) -> DataFrame:
    """The current-lines table (written once per application and input)."""
    return materialized(spark, base, "current_lines", lambda: ingest.current_lines(raw(spark, base)))


def parsed(spark: SparkSession, base: str) -> DataFrame:
    """Current lines with their time and numbers parsed (written once per application and input).

    Filters on parsed values would otherwise parse every line again, as would each further use of the lines.
    """
    return materialized(spark, base, "parsed_lines", lambda: cleaning.parsed_lines(current(spark, base)))


def split_series(spark: SparkSession) -> bool:
    """Whether ``netpulse.clean.splitSeries`` is ``true``: one series holds a large share of all rows."""
    return spark.conf.get("netpulse.clean.splitSeries", "false").lower() == "true"


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean series rows (written once per application and input), in weekly chunks if series are split."""
    split = split_series(spark)
    return materialized(
        spark, base, f"clean_series{'_split' if split else ''}",
        lambda: cleaning.clean_measurements(current(spark, base), split_series=True)
        if split
        else cleaning.clean_parsed(spread(spark, base, parsed(spark, base), SERIES)),
    )


def target_rows(spark: SparkSession, base: str) -> DataFrame:
    """Long-form target rows of the clean series (with ``hour``)."""
    rows = targets.select_targets(clean(spark, base))
    return rows if split_series(spark) else spread(spark, base, rows, METRIC_KEYS)


def treated(spark: SparkSession, base: str) -> DataFrame:
    """Outlier-treated target rows."""
    return outliers.treat_outliers(target_rows(spark, base), split_series=split_series(spark))


def split_scaled(spark: SparkSession, base: str) -> DataFrame:
    """Treated, scaled and split target rows."""
    return targets.split_holdout(scaling.scale_target(treated(spark, base)))


def grid(
    spark: SparkSession, base: str, days: int | Column = 2, hours: Sequence[int] | Column = SLOT_HOURS
) -> DataFrame:
    """The future grid after each series' last observation."""
    anchors = targets.last_observation(clean(spark, base))
    return features.future_grid(anchors, days, hours).select(
        "site_code", "probe_code", "direction", "step", "ts"
    )


def grid_from_clean(
    clean: DataFrame, days: int | Column = 2, hours: Sequence[int] | Column = SLOT_HOURS
) -> DataFrame:
    """The future grid after each series' last row of ``clean``."""
    anchors = targets.last_observation(clean)
    return features.future_grid(anchors, days, hours).select(
        "site_code", "probe_code", "direction", "step", "ts"
    )


def naive_future(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal-naive future forecast of treated values, bounded by history (``bounded``)."""
    fut = baseline.future_naive(treated(spark, base), grid(spark, base))
    bounds = outliers.history_bounds(target_rows(spark, base))
    return outliers.bound_by_history(fut, bounds)


def naive_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Holdout pairs of the seasonal-naive forecast, in original units and scaled."""
    return baseline.holdout_pairs(split_scaled(spark, base))

