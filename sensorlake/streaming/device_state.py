"""Each device's reading count and latest reading, kept as streaming state.

A streaming aggregation per ``device_id`` holds the running count and the latest
reading, ordered by ``(timestamp, arrival_seq)``: a later event time wins, equal times
go to the later arrival, and a late reading with an older time never replaces it.  Each
micro-batch appends the new state of the devices it touched to a change log under its
own ``batch_id`` partition (a replayed micro-batch overwrites its own partition); the
current table is the newest logged row per device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sensorlake.streaming.sources import start, state_partitions

DEVICE_PARTITIONS = 32  # for state of one row per device

STATE_COLUMNS = (
    "device_id", "readings", "last_event_id", "last_timestamp", "last_temperature", "last_co2", "last_battery",
)
LOG_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("readings", T.LongType()),
    T.StructField("last_event_id", T.StringType()),
    T.StructField("last_timestamp", T.TimestampType()),
    T.StructField("last_temperature", T.DoubleType()),
    T.StructField("last_co2", T.IntegerType()),
    T.StructField("last_battery", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])


def device_updates(silver_stream: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("event_id", "timestamp", "temperature", "co2", "battery"),
        F.struct("timestamp", "arrival_seq"),
    )
    return silver_stream.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), latest.alias("last"),
    ).select(
        "device_id", "readings",
        F.col("last.event_id").alias("last_event_id"),
        F.col("last.timestamp").alias("last_timestamp"),
        F.col("last.temperature").alias("last_temperature"),
        F.col("last.co2").alias("last_co2"),
        F.col("last.battery").alias("last_battery"),
    )


class DeviceLogWriter:
    def __init__(self, log_path: str):
        self.log_path = log_path

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        (
            changed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(self.log_path)
        )


def start_device_state(silver_stream: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None):
    writer = device_updates(silver_stream).writeStream.outputMode("update").foreachBatch(DeviceLogWriter(log_path))
    with state_partitions(silver_stream.sparkSession, DEVICE_PARTITIONS):
        return start(writer, checkpoint, trigger)


def read_device_state(spark: SparkSession, log_path: str) -> DataFrame:
    """Current state: each device's row from the newest micro-batch that touched it."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except AnalysisException:
        log = spark.createDataFrame([], LOG_SCHEMA)
    newest = F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("batch_id"))
    return log.groupBy("device_id").agg(newest.alias("s")).select(
        "device_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]]
    )
