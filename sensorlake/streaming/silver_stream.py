"""Bronze lines to Silver as a stream, and anomaly alerts from the Silver stream.

Lines are trimmed, decoded, typed and filtered by the batch Silver rules (all
stateless), then each event id's earliest-arriving valid row is kept once
(``state.first_valid_rows``).  Silver goes to Spark's file sink, partitioned by event
date: the sink's commit log makes every micro-batch land exactly once, and downstream
streams read Silver through that log, so they see only committed rows.

Streaming Silver keeps ``arrival_seq`` beside the Silver columns: it is the tie-break
for "latest reading" state downstream and traces each row to its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.flags import flag_kinds, flag_sum
from sensorlake.operators import raw, silver
from sensorlake.rules import SILVER_COLUMNS, SILVER_SCHEMA
from sensorlake.session import pin_utc
from sensorlake.streaming.sources import start, state_partitions
from sensorlake.streaming.state import first_valid_rows

STREAM_SILVER_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField("arrival_seq", T.LongType())])
STREAM_SILVER_COLUMNS = (*SILVER_COLUMNS, "arrival_seq")
FILES_PER_DAY = 8
LEAST_STATE_PARTITIONS = 32  # cores may join later, the number of partitions stays

ALERT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("kinds", T.ArrayType(T.StringType())),
    T.StructField("flag_count", T.IntegerType()),
])


def silver_rows(lines: DataFrame) -> DataFrame:
    """New Silver rows of a stream of raw lines (plus ``arrival_seq``)."""
    valid = silver.filtered(silver.typed(raw.decode(raw.line_scan(lines))))
    return silver.with_calendar(first_valid_rows(valid)).select(*STREAM_SILVER_COLUMNS)


def start_silver(lines: DataFrame, silver_path: str, checkpoint: str, trigger: dict | None = None):
    """Start Bronze-to-Silver; Silver is appended under ``silver_path`` by event date.

    Each day's rows of a micro-batch go to at most ``FILES_PER_DAY`` tasks, which write one file each.
    The ids are kept in two state partitions per core.
    """
    spark = lines.sparkSession
    spread = F.pmod(F.xxhash64("event_id"), F.lit(FILES_PER_DAY))
    writer = (
        silver_rows(lines).repartition("year", "month", "day", spread).writeStream.outputMode("append").format("parquet")
        .option("path", silver_path).partitionBy("year", "month", "day")
    )
    with state_partitions(spark, max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)):
        return start(writer, checkpoint, trigger)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Committed streaming Silver (with ``arrival_seq``)."""
    pin_utc(spark)
    return spark.read.schema(STREAM_SILVER_SCHEMA).parquet(silver_path).select(*STREAM_SILVER_COLUMNS)


def silver_source(spark: SparkSession, silver_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming Silver as the source of downstream streams."""
    pin_utc(spark)
    reader = spark.readStream.schema(STREAM_SILVER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(silver_path).select(*STREAM_SILVER_COLUMNS)


def alerts(silver_stream: DataFrame) -> DataFrame:
    """One alert per Silver reading with at least one anomaly flag set."""
    return silver_stream.where(flag_sum() > 0).select(
        "event_id", "device_id", "timestamp",
        flag_kinds().alias("kinds"), flag_sum().cast("int").alias("flag_count"),
    )


def start_alerts(silver_stream: DataFrame, alerts_path: str, checkpoint: str, trigger: dict | None = None):
    """Append alerts to ``alerts_path``; Silver emits each id once, so each alert comes once."""
    writer = alerts(silver_stream).writeStream.outputMode("append").format("parquet").option("path", alerts_path)
    return start(writer, checkpoint, trigger)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
