"""Laws of the landing jobs on the generated tables."""

import os
import tempfile

from pyspark.sql import functions as F

from netpulse.sources import ingest, measurements
from netpulse.sources.tables import inputs


def test_delimited_fields_equal_landed_columns(spark, data_dir):
    # The odd tables null some landed columns on purpose while raw_line keeps the
    # text, so the law is checked on a regular scale.
    t = inputs(spark, os.path.join(data_dir, "sf0.01"))
    split = measurements.read_delimited(t["readings"], t["files"]).dropDuplicates(["file_id", "source_row"])
    landed = t["readings"].dropDuplicates(["file_id", "source_row"])
    joined = split.alias("s").join(landed.alias("r"), ["file_id", "source_row"])
    speed = F.when(F.col("s.direction") == "upload", F.col("r.upload")).otherwise(F.col("r.download"))
    mismatch = F.lit(False)
    for c in ["tanggal", "jam", "latency", "packet_loss", "jitter", "sit_person"]:
        mismatch = mismatch | ~F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}"))
    mismatch = mismatch | ~F.col("s.speed").eqNullSafe(speed)
    assert joined.count() == landed.count()
    assert joined.where(mismatch).count() == 0


def test_file_report_counts_add_up(spark, data_dir):
    t = inputs(spark, os.path.join(data_dir, "odd"))
    raw = measurements.read_all(t["readings"], t["files"], t["cells"])
    rep = ingest.file_quality_report(raw, t["files"])
    assert rep.count() == t["files"].count()
    bad = rep.where(
        (F.col("blank") + F.col("bad_time") + F.col("no_metric") + F.col("usable") != F.col("distinct_lines"))
        | (F.col("lines") < F.col("distinct_lines"))
    )
    assert bad.count() == 0
    assert rep.agg(F.sum("lines")).first()[0] == raw.count()
