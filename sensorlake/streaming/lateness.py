"""How late readings reach streaming Silver, to choose the lateness limit of watermarked Gold.

A reading's high mark is the latest event time among the readings that arrived before it.  Every
micro-batch takes the mark that its predecessors left behind, so where one ends does not matter.
Within a micro-batch arrivals are split into ranges: only each range's latest time is compared across
ranges, and the ranges are worked through side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.flags import hour_label
from sensorlake.sources.folders import finished, read_folders
from sensorlake.streaming.sources import start

RANGE = 100_000
DAY, HOUR = 86_400, 3_600

COUNTS_SCHEMA = T.StructType([
    T.StructField("date_hour", T.StringType()),
    T.StructField("limit_days", T.IntegerType()),
    T.StructField("readings", T.LongType()),
    T.StructField("latest", T.LongType()),
    T.StructField("batch", T.StringType()),
])


def with_limit_days(readings: DataFrame, mark: int | None = None, width: int = RANGE) -> DataFrame:
    """Hour, event time in seconds and ``limit_days`` of readings with ``arrival_seq`` and ``timestamp``.

    ``limit_days`` is the smallest number of whole days by which the watermark must trail the high
    mark so that the reading's hour is still open.  ``mark`` is the latest event time before them.
    """
    rows = readings.select("arrival_seq", F.unix_timestamp("timestamp").alias("at"), hour_label(F.col("timestamp")).alias("date_hour"))
    rows = rows.withColumn("part", F.floor(F.col("arrival_seq") / width))
    parts = rows.groupBy("part").agg(F.max("at").alias("at"))  # one row per range, however many readings
    parts = parts.select("part", F.max("at").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    within = F.max("at").over(Window.partitionBy("part").orderBy("arrival_seq").rowsBetween(Window.unboundedPreceding, -1))
    high = F.greatest(within, "earlier", F.lit(mark).cast("long"))
    past = high - (F.floor(F.col("at") / HOUR) + 1) * HOUR
    late = F.when(past >= 0, F.floor(past / DAY) + 1).otherwise(0).cast("int")
    return rows.join(parts, "part").select("date_hour", "at", late.alias("limit_days"))


class LatenessWriter:
    """Stores each micro-batch's counts in a folder of its own, which a repeated micro-batch replaces."""

    def __init__(self, path: str, width: int = RANGE):
        self.path = path
        self.width = width

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [b for b in finished(spark, self.path, "batch") if int(b) < batch_id]
        mark = read_folders(spark, self.path, "batch", earlier, COUNTS_SCHEMA).agg(F.max("latest")).first()[0]
        counts = with_limit_days(batch, mark, self.width).groupBy("date_hour", "limit_days").agg(F.count(F.lit(1)).alias("readings"), F.max("at").alias("latest"))
        counts.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def start_lateness(silver_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, width: int = RANGE):
    """Count streaming Silver's readings by the lateness limit they need.

    The source must hand over whole Silver micro-batches (no limit of files per trigger), so that
    arrivals of a later micro-batch are never counted first.
    """
    return start(silver_stream.writeStream.foreachBatch(LatenessWriter(path, width)), checkpoint, trigger)


def late_reading_report(spark: SparkSession, path: str) -> DataFrame:
    """Per hour and limit: the readings that need it, and those that need more and would be lost."""
    stored = read_folders(spark, path, "batch", finished(spark, path, "batch"), COUNTS_SCHEMA)
    counts = stored.groupBy("date_hour", "limit_days").agg(F.sum("readings").alias("readings"))
    greater = Window.partitionBy("date_hour").orderBy(F.desc("limit_days")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("lost_readings", F.coalesce(F.sum("readings").over(greater), F.lit(0)))
