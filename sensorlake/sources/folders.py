"""Tables kept as folders that Spark finishes one at a time.

A Spark write ends by putting a ``_SUCCESS`` marker into its folder.  Tables here consist of
``<key>=<value>`` folders, each written once, and readers look only at those with the marker.  So a
write that stops at any point changes nothing for them, and the marker is the one step that
switches to the new state.  Files of earlier states stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_SUCCESS"


def _subfolders(spark: SparkSession, path: str, key: str) -> dict[str, bool]:
    """The values of ``key`` among the folders under ``path``, and whether each is finished."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop.Path(folder, f"{key}=*")) or []
    names = [status.getPath() for status in found if status.isDirectory()]
    return {p.getName().split("=", 1)[1]: files.exists(hadoop.Path(p, MARKER)) for p in names}


def finished(spark: SparkSession, path: str, key: str) -> list[str]:
    """Values of ``key`` whose folders are complete, in ascending order of their text."""
    return sorted(value for value, done in _subfolders(spark, path, key).items() if done)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so joins and unions with it cost nothing."""
    return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema])


def read_folders(spark: SparkSession, path: str, key: str, values: list[str], schema: T.StructType) -> DataFrame:
    """The rows of these folders; ``schema`` may name ``key`` and any partition column below it."""
    if not values:
        return no_rows(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{key}={v}" for v in values]).select(*schema.fieldNames())


def write_version(df: DataFrame, path: str) -> None:
    """Replace a versioned table: write the next version beside the current one, which stays readable."""
    taken = [int(v) for v in _subfolders(df.sparkSession, path, "version")]
    df.write.mode("errorifexists").parquet(f"{path}/version={max(taken, default=0) + 1:010d}")


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: str | None = None) -> DataFrame:
    """The current version of a versioned table, or an earlier one; no rows before the first."""
    done = finished(spark, path, "version")
    chosen = [v for v in done if v == version] if version else done[-1:]
    return read_folders(spark, path, "version", chosen, schema)
