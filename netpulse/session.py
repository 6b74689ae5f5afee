"""Session-level helpers: shared work folder and code shipping for grouped jobs."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Written tables
    there survive the loss of any executor. Only a local session may leave it unset;
    its tables then go below the table warehouse, which is a local folder by default.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        ckpt = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = ckpt.get() if ckpt.isDefined() else None
    if not path and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/netpulse-work"
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for one written table."""
    return f"{work_dir(spark)}/netpulse/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back, cutting the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package() -> None:
    """Pickle this package by value, so Python workers need not have it installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["netpulse"])
