"""Hourly Gold from the Silver stream.

``start_hourly_gold`` keeps every hour open: a streaming aggregation on the hour label
holds each hour's running counts, sums, minima and maxima in the state store, and each
micro-batch stores new Gold rows for just the hours it changed, in a folder of its own
that a replayed micro-batch replaces.  An hour's row in the newest folder is the current
one.  State is one small row per hour, however many readings arrive.

``start_watermarked_gold`` trades late readings for bounded state: with an event-time
watermark of ``lateness``, an hour is written once, final, when the watermark passes
its end; readings later than that are dropped by Spark and its state is freed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.flags import flag_columns, hour_label
from sensorlake.operators.gold import _hourly_aggs
from sensorlake.rules import FLAG_NAMES, GOLD_COLUMNS, GOLD_SCHEMA
from sensorlake.sources.folders import finished, read_folders
from sensorlake.streaming.sources import start, state_partitions

HOUR_PARTITIONS = 8  # for state of one row per hour
LOG_SCHEMA = T.StructType(GOLD_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def _flagged(silver_stream: DataFrame, *keys) -> DataFrame:
    return silver_stream.select(
        *keys, "temperature", "humidity", "co2", "battery",
        *[v.alias(k) for k, v in flag_columns().items()],
    )


def _total() -> F.Column:
    return sum((F.col(f"num_{n}") for n in FLAG_NAMES[1:]), F.col(f"num_{FLAG_NAMES[0]}"))


def hourly_updates(silver_stream: DataFrame) -> DataFrame:
    """Running Gold per hour label (to be written in update mode)."""
    flagged = _flagged(silver_stream, hour_label(F.col("timestamp")).alias("date_hour"))
    return flagged.groupBy("date_hour").agg(*_hourly_aggs()).withColumn("total_anomalies", _total())


class GoldHourWriter:
    """``foreachBatch`` writer storing the new Gold rows of the hours changed in a micro-batch."""

    def __init__(self, gold_path: str):
        self.gold_path = gold_path

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.select(*GOLD_COLUMNS).write.mode("overwrite").parquet(f"{self.gold_path}/batch={batch_id}")


def start_hourly_gold(silver_stream: DataFrame, gold_path: str, checkpoint: str, trigger: dict | None = None):
    writer = hourly_updates(silver_stream).writeStream.outputMode("update").foreachBatch(GoldHourWriter(gold_path))
    with state_partitions(silver_stream.sparkSession, HOUR_PARTITIONS):
        return start(writer, checkpoint, trigger)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Current Gold: each hour's row from the newest micro-batch that changed it."""
    log = read_folders(spark, gold_path, "batch", finished(spark, gold_path, "batch"), LOG_SCHEMA)
    newest = F.max_by(F.struct(*GOLD_COLUMNS), "batch")
    return log.groupBy("date_hour").agg(newest.alias("hour")).select("hour.*")


def watermarked_hours(silver_stream: DataFrame, lateness: str) -> DataFrame:
    """Final Gold rows of hours the watermark has passed."""
    flagged = _flagged(silver_stream, "timestamp").withWatermark("timestamp", lateness)
    return (
        flagged.groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(*_hourly_aggs())
        .withColumn("total_anomalies", _total())
        .withColumn("date_hour", hour_label(F.col("w.start")))
        .select(*GOLD_COLUMNS)
    )


def start_watermarked_gold(silver_stream: DataFrame, gold_path: str, checkpoint: str,
                           lateness: str = "1 day", trigger: dict | None = None):
    writer = (
        watermarked_hours(silver_stream, lateness).writeStream.outputMode("append")
        .format("parquet").option("path", gold_path)
    )
    with state_partitions(silver_stream.sparkSession, HOUR_PARTITIONS):
        return start(writer, checkpoint, trigger)


def read_final_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).parquet(gold_path).select(*GOLD_COLUMNS)
