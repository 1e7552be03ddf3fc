"""The landing folder as a stream source.

Deliveries land as Parquet files of ``(arrival_seq, line)`` rows.  Spark's file source
takes new files oldest first, so files landed in arrival order are read in arrival
order; ``files_per_trigger`` bounds the work of one micro-batch.  Rows carry their
``arrival_seq``, so nothing depends on how files are cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlake.session import pin_utc

LINE_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
])


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stream every line landed in ``folder``: ``arrival_seq, line`` (plus ``carry``: ``delivery_id``)."""
    pin_utc(spark)
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
        .select("arrival_seq", "line", *carry)
    )


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams first started inside keep their state in at most ``most`` partitions, for good.

    Every micro-batch stores a new version of each state partition, however little changed in it, so
    with the session's number of shuffle partitions small micro-batches mostly wait for those files.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), most)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def start(writer, checkpoint: str, trigger: dict | None):
    """Start a configured ``DataStreamWriter`` with its checkpoint and trigger.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes what
    has landed so far and stops (``availableNow``), which suits scheduled runs.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
