"""Load the landed measurement tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a landing folder holds.
TABLES = ("qos_sites", "qos_files", "qos_readings", "workbook_cells", "forecast_requests")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def inputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three tables every ingest starts from: readings, files and workbook cells."""
    return {
        "readings": table(spark, base, "qos_readings"),
        "files": table(spark, base, "qos_files"),
        "cells": table(spark, base, "workbook_cells"),
    }
