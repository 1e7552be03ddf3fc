"""Session helpers: time zone and shared work locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Readings carry no zone and mean UTC; calendar fields are derived in the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint
    directory.  Where neither is set, a session whose driver and executors are one local
    process gets a temporary folder for its lifetime; a cluster session raises, because
    its machines could not read each other's local files.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/sensorlake/{name}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    Cuts the plan where several later steps need the same costly rows; the written table
    outlives any executor.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
