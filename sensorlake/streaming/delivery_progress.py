"""How far the stream has come with every landed file.

Each micro-batch stores, in folders of its own that a repeated micro-batch replaces, the first
arrivals of its event ids (``plans.arrivals``) and per delivery the lines seen and found valid.  A
line that claims an id is a duplicate if an earlier line, of this micro-batch or of one before,
claimed it; the stored first arrivals tell both.  All of it is joins and aggregates; no state is kept
outside these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators import raw, silver
from sensorlake.plans import arrivals
from sensorlake.session import stage
from sensorlake.sources.folders import finished, read_folders
from sensorlake.streaming.sources import start

PROGRESS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("lines_seen", T.LongType()),
    T.StructField("lines_valid", T.LongType()),
    T.StructField("batch", T.LongType()),
])
CARRIED = ("delivery_id",)


def _claims(spark: SparkSession, ids: str, loads: list[str]) -> DataFrame:
    stored = arrivals.read_loads(spark, ids, loads).where("raw_arrival_seq IS NOT NULL")
    return stored.select("event_id", F.col("raw_arrival_seq").alias("arrival_seq"))


def valid_lines(decoded: DataFrame, own: DataFrame, earlier: DataFrame) -> DataFrame:
    """The ``delivery_id`` of each valid line: sound, and the first to claim its id.

    ``own`` holds the first claims of these lines, ``earlier`` those of the lines before.  Lines are
    judged where they lie, so only their ids and places are shuffled.
    """
    new = own.join(earlier, "event_id", "left_anti")
    sound = raw.sound_lines(decoded).select("event_id", "arrival_seq", *CARRIED)
    return sound.join(new, ["event_id", "arrival_seq"], "left_semi").select(*CARRIED)


class ProgressWriter:
    """``foreachBatch`` writer for lines with their ``delivery_id``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, ids = batch.sparkSession, f"{self.path}/ids"
        decoded = stage(spark, raw.decode(raw.line_scan(batch, carry=CARRIED), carry=CARRIED), "progress")
        arrivals.add_load(silver.typed(decoded), ids, str(batch_id))
        earlier = [load for load in finished(spark, ids, "load") if int(load) < batch_id]
        valid = valid_lines(decoded, _claims(spark, ids, [str(batch_id)]), _claims(spark, ids, earlier))
        lines = batch.select("delivery_id", F.lit(0).alias("valid")).unionByName(valid.select("delivery_id", F.lit(1).alias("valid")))
        counts = lines.groupBy("delivery_id").agg(F.count_if(F.col("valid") == 0).alias("lines_seen"), F.sum("valid").alias("lines_valid"))
        counts.write.mode("overwrite").parquet(f"{self.path}/progress/batch={batch_id}")


def start_delivery_progress(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Follow a stream of ``arrival_seq``, ``delivery_id`` and ``line`` that comes in order of arrival."""
    return start(lines.writeStream.foreachBatch(ProgressWriter(path)), checkpoint, trigger)


def delivery_progress(spark: SparkSession, path: str, deliveries: DataFrame) -> DataFrame:
    """Every delivery, announced or seen, with its lines so far and the micro-batch that took the last one."""
    progress = f"{path}/progress"
    counts = read_folders(spark, progress, "batch", finished(spark, progress, "batch"), PROGRESS_SCHEMA).groupBy("delivery_id").agg(
        F.sum("lines_seen").alias("lines_seen"), F.sum("lines_valid").alias("lines_valid"), F.max("batch").alias("micro_batch"))
    announced = deliveries.select("delivery_id", "source_file", "attempt", "declared_lines")
    none = F.lit(0).cast("long")
    return announced.join(counts, "delivery_id", "full").select(
        "delivery_id", "source_file", "attempt", "declared_lines",
        F.coalesce("lines_seen", none).alias("lines_seen"), F.coalesce("lines_valid", none).alias("lines_valid"), "micro_batch",
    )
