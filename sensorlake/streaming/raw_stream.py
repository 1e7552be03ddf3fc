"""Raw validation while lines stream in.

Each non-blank line is charged to the first raw rule it fails, exactly as the batch
validator does, with the duplicate rule judged against every earlier line of the
stream.  Every micro-batch writes, under its own folder or ``batch_id`` partition so a
replayed batch overwrites rather than adds:

* ``valid/``       lines passing every rule, as JSON lines ``{arrival_seq, text}``
* ``quarantine/``  parsed lines failing a rule, as JSON lines ``{arrival_seq, text, reason}``
* ``claims/``      the first line of the micro-batch that claims each event id
* ``counters/``    the eight counters of the micro-batch alone
* ``report/``      the running report after the micro-batch (sum of counters so far)

Counters only ever add, so the running report never decreases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sensorlake.operators import raw
from sensorlake.rules import REPORT_COLUMNS
from sensorlake.session import stage
from sensorlake.sources.folders import finished, read_folders
from sensorlake.streaming.sources import start

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("reason", T.StringType()),
])
VALID_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("text", T.StringType()),
])
CLAIMS_SCHEMA = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("first_seq", T.LongType())])
COUNTER_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in REPORT_COLUMNS] + [T.StructField("batch_id", T.LongType())]
)


def _write_batch_part(df: DataFrame, path: str, batch_id: int, fmt: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").format(fmt).save(path)
    )


def _counters(batch: DataFrame) -> DataFrame:
    return raw.quality_report(batch)


class RawValidationSink:
    """``foreachBatch`` writer for a stream of raw lines."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Staged, not cached: a cached join keeps every shuffle partition, and each would become a file of each output.
        batch = stage(spark, self._classified(batch, batch_id), "raw-classified")
        _write_batch_part(
            batch.where(F.col("reason").isNull()).select("arrival_seq", "text"),
            f"{self.out_dir}/valid", batch_id, "json",
        )
        _write_batch_part(
            batch.where(F.col("reason").isNotNull() & (F.col("reason") != "json_errors"))
            .select("arrival_seq", "text", "reason"),
            f"{self.out_dir}/quarantine", batch_id, "json",
        )
        _write_batch_part(_counters(batch), f"{self.out_dir}/counters", batch_id, "parquet")
        so_far = read_counters(spark, self.out_dir).where(F.col("batch_id") <= batch_id)
        _write_batch_part(_sum_counters(so_far), f"{self.out_dir}/report", batch_id, "parquet")

    def _classified(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Every non-blank line with its ``reason``, after storing which event ids the lines claim."""
        spark, claims = lines.sparkSession, f"{self.out_dir}/claims"
        decoded = stage(spark, raw.decode(raw.line_scan(lines), keep_text=True), "raw-lines")
        raw.first_claims(decoded).write.mode("overwrite").parquet(f"{claims}/batch={batch_id}")
        before = [b for b in finished(spark, claims, "batch") if int(b) < batch_id]
        return raw.classify(decoded, read_folders(spark, claims, "batch", before, CLAIMS_SCHEMA)).select("arrival_seq", "text", "reason")


def start_raw_validation(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start the streaming raw validator; returns the ``StreamingQuery``."""
    return start(lines.writeStream.foreachBatch(RawValidationSink(out_dir)), checkpoint, trigger)


def read_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema(COUNTER_SCHEMA).parquet(f"{out_dir.rstrip('/')}/counters")
    except AnalysisException:
        return spark.createDataFrame([], COUNTER_SCHEMA)


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in REPORT_COLUMNS])


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running report after the last committed micro-batch (zeros before any)."""
    return _sum_counters(read_counters(spark, out_dir))


def read_report_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as it stood after each micro-batch: ``batch_id`` plus the eight counters."""
    try:
        return spark.read.schema(COUNTER_SCHEMA).parquet(f"{out_dir.rstrip('/')}/report")
    except AnalysisException:
        return spark.createDataFrame([], COUNTER_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        df = spark.read.schema(QUARANTINE_SCHEMA).json(f"{out_dir.rstrip('/')}/quarantine")
    except AnalysisException:
        df = spark.createDataFrame([], QUARANTINE_SCHEMA)
    return df.select("arrival_seq", "text", "reason")


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        df = spark.read.schema(VALID_SCHEMA).json(f"{out_dir.rstrip('/')}/valid")
    except AnalysisException:
        df = spark.createDataFrame([], VALID_SCHEMA)
    return df.select("arrival_seq", "text")
