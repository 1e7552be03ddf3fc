"""The feed and the Bronze landing zone.

A source file may be landed several times (an upload that stopped early, then the
complete retry).  Only the highest attempt of each source file counts; its lines are
the *feed*.  Bronze stores every feed line verbatim as text, partitioned by the
delivery's batch date.  Each Bronze text record is a tab-separated landing header
(arrival_seq, line_no, source_file) followed by the line itself, byte for byte, so
that arrival order survives the round trip without relying on file layout.  The files are
compressed, which takes a fraction of the disk and network; Spark reads them back as text.  One task
reads a compressed file from end to end, so files are kept short.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE_READ_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

BRONZE_COLUMNS = ("arrival_seq", "source_file", "line_no", "line", "year", "month", "day")


LINES_PER_FILE = 100_000


def winning_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that are the highest attempt of their source file."""
    latest = Window.partitionBy("source_file")
    return (
        deliveries.withColumn("_top_attempt", F.max("attempt").over(latest))
        .where(F.col("attempt") == F.col("_top_attempt"))
        .drop("_top_attempt")
    )


def superseded_flags(deliveries: DataFrame) -> DataFrame:
    """Every delivery with ``superseded``: another attempt of its file is higher."""
    latest = Window.partitionBy("source_file")
    return deliveries.withColumn("superseded", F.col("attempt") < F.max("attempt").over(latest))


def feed(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of the winning attempts with their delivery's file, device, batch date and landing time.

    The delivery side is small relative to the lines; adaptive execution broadcasts it
    when its measured size allows and falls back to a shuffle join otherwise.
    """
    winners = winning_deliveries(deliveries).select(
        "delivery_id", "source_file", F.col("device_id").alias("file_device_id"),
        "batch_date", "landed_at",
    )
    return lines.join(winners, "delivery_id", "inner")


def feed_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Just the feed's ``arrival_seq`` and ``line`` (a semi-join: no delivery columns carried)."""
    winners = winning_deliveries(deliveries).select("delivery_id")
    return lines.join(winners, "delivery_id", "left_semi").select("arrival_seq", "line")


def bronze_rows(feed_df: DataFrame) -> DataFrame:
    """The Bronze view of the feed: one row per line with its batch-date partition values."""
    return feed_df.select(
        "arrival_seq", "source_file", "line_no", "line",
        F.year("batch_date").alias("year"),
        F.month("batch_date").alias("month"),
        F.dayofmonth("batch_date").alias("day"),
    )


def land_bronze(feed_df: DataFrame, path: str) -> None:
    """Write the feed to Bronze as text partitioned by year/month/day of batch date.

    Dynamic partition overwrite replaces exactly the batch dates present in this
    landing and leaves all other partitions alone, so a rerun after a stop converges
    to the same Bronze as one uninterrupted run.  Inputs are resolved before anything
    is written, so a missing input path fails the job without touching Bronze.
    """
    rows = bronze_rows(feed_df)
    record = F.concat_ws(
        "\t", F.col("arrival_seq").cast("string"), F.col("line_no").cast("string"),
        F.col("source_file"), F.col("line"),
    )
    (
        rows.select(record.alias("value"), "year", "month", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .partitionBy("year", "month", "day")
        .text(path)
    )


def read_bronze(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Read Bronze back with an explicit schema; lines keep trailing carriage returns.

    With ``first_day`` or ``last_day``, only the partitions of batch dates in that range are read.
    """
    raw = spark.read.schema(BRONZE_READ_SCHEMA).option("lineSep", "\n").text(path)
    batch_date = F.make_date("year", "month", "day")
    if first_day is not None:
        raw = raw.where(batch_date >= F.lit(first_day).cast("date"))
    if last_day is not None:
        raw = raw.where(batch_date <= F.lit(last_day).cast("date"))
    parts = F.split(F.col("value"), "\t", 4)
    return raw.select(
        parts.getItem(0).cast("bigint").alias("arrival_seq"),
        parts.getItem(2).alias("source_file"),
        parts.getItem(1).cast("int").alias("line_no"),
        parts.getItem(3).alias("line"),
        "year", "month", "day",
    )


def bronze_days(spark: SparkSession, path: str) -> list[str]:
    """The batch dates that Bronze holds, in order; lists folders and reads no line."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop.Path(path, "year=*/month=*/day=*")) or []
    parts = [[int(p.split("=")[1]) for p in str(status.getPath()).split("/")[-3:]] for status in found]
    return sorted(str(date(*p)) for p in parts)


def bronze_partition_summary(bronze: DataFrame) -> DataFrame:
    """Per batch date: distinct files, lines and the highest arrival_seq."""
    return (
        bronze.groupBy(F.make_date("year", "month", "day").alias("batch_date"))
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.max("arrival_seq").alias("max_arrival_seq"),
        )
    )
