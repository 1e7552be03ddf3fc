"""Silver: typed, filtered, one row per event id, partitioned by event date.

Silver filters before it deduplicates, so a rejected first delivery followed by a
good resend keeps the resend.  The survivor of an event id is its earliest-arriving
valid row, chosen with a grouped ``min`` over ``struct(arrival_seq, ...)``: partial
aggregation collapses hot ids on the map side, so no reducer ever holds a whole
group of copies.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.parsing import numeric_value, silver_timestamp, truncated_int
from sensorlake.operators.raw import in_bounds
from sensorlake.rules import (
    AUDIT_COUNTERS,
    MEASURES,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
)

TYPED_COLUMNS = (
    "arrival_seq", "event_id", "device_id", "timestamp", "temperature", "humidity", "co2", "battery", "status",
)


@cache
def _typed_fields() -> tuple[Column, ...]:
    """The typed columns of a decoded record, built once for all days of a job."""
    return (
        F.col("arrival_seq"), F.col("event_id"), F.col("device_id"),
        silver_timestamp(F.col("timestamp")).alias("timestamp"),
        numeric_value(F.col("temperature")).alias("temperature"),
        numeric_value(F.col("humidity")).alias("humidity"),
        truncated_int(F.col("co2")).alias("co2"),
        truncated_int(F.col("battery")).alias("battery"),
        F.col("status"),
    )


def typed(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type every decoded record; failed conversions become null and never fail the job."""
    values = F.struct(*_typed_fields(), *[F.col(c) for c in carry])
    # As in decode, the generator keeps later filters from repeating the typing.
    return decoded.where(~F.col("json_error")).select(F.inline(F.array(values)))


@cache
def passes_silver_rules() -> Column:
    present = F.lit(True)
    for c in ("event_id", "device_id", "timestamp", *MEASURES):
        present = present & F.col(c).isNotNull()
    ranged = F.lit(True)
    for m in MEASURES:
        ranged = ranged & in_bounds(F.col(m), m)
    return present & ranged


def filtered(typed_df: DataFrame) -> DataFrame:
    """Typed records passing the Silver null and range rules (all copies kept)."""
    return typed_df.where(passes_silver_rules())


def earliest_per_event(filtered_df: DataFrame, keep_seq: bool = False) -> DataFrame:
    """One row per event_id: the earliest-arriving one."""
    payload = [c for c in TYPED_COLUMNS if c not in ("event_id",)]
    first = filtered_df.groupBy("event_id").agg(F.min(F.struct(*payload)).alias("_first"))
    cols = [F.col("event_id")] + [F.col(f"_first.{c}").alias(c) for c in payload]
    out = first.select(*cols)
    return out if keep_seq else out.drop("arrival_seq")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add year, month, day and hour of the UTC event time."""
    ts = F.col("timestamp")
    return df.withColumns({
        "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts),
    })


def readings(filtered_df: DataFrame) -> DataFrame:
    """Silver rows in Silver column order."""
    return with_calendar(earliest_per_event(filtered_df)).select(*SILVER_COLUMNS)


def readings_with_seq(filtered_df: DataFrame) -> DataFrame:
    """Silver rows plus ``arrival_seq`` of the line behind each row."""
    return with_calendar(earliest_per_event(filtered_df, keep_seq=True)).select(*SILVER_COLUMNS, "arrival_seq")


def write_silver(silver: DataFrame, path: str, touched_days_only: bool = False) -> None:
    """Write Silver as Parquet partitioned by year/month/day of event time.

    A full run replaces all of Silver; ``touched_days_only`` replaces just the day
    partitions present in ``silver`` and leaves the others' files untouched.  The rows
    are redistributed by day (with adaptive rebalancing splitting heavy days) so each
    day is written by a handful of tasks rather than by every task.
    """
    mode = "dynamic" if touched_days_only else "static"
    (
        silver.select(*SILVER_COLUMNS)
        .hint("rebalance", "year", "month", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("year", "month", "day")
        .parquet(path)
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read Silver back with its schema (an empty Silver still reads back)."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def read_silver_range(spark: SparkSession, path: str, first_day, last_day) -> DataFrame:
    """Silver rows whose UTC event date lies in [first_day, last_day]; prunes partitions."""
    silver = read_silver(spark, path)
    day = F.make_date("year", "month", "day")
    return silver.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))


def event_days(df: DataFrame) -> list:
    """The UTC days of the rows' timestamps; at most one value per calendar day reaches the caller."""
    day = F.to_date("timestamp").alias("day")
    return sorted(r.day for r in df.select(day).where(F.col("day").isNotNull()).distinct().collect())


def on_days(silver: DataFrame, days: list) -> DataFrame:
    """Silver rows of these days; reads only their partitions."""
    return silver.where(F.make_date("year", "month", "day").isin(days) if days else F.lit(False))


def audit(df: DataFrame, source: str) -> DataFrame:
    """The eleven-field audit report of a Silver-shaped table, in one aggregation pass.

    Null counters count nulls; range counters count non-null values out of bounds;
    ``duplicate_event_ids`` is rows minus distinct event ids with null as one value.
    An empty table passes.
    """
    counters = {
        "null_event_id": F.count_if(F.col("event_id").isNull()),
        "null_device_id": F.count_if(F.col("device_id").isNull()),
        "null_timestamp": F.count_if(F.col("timestamp").isNull()),
    }
    for m in MEASURES:
        counters[f"bad_{m}"] = F.count_if(F.col(m).isNotNull() & ~in_bounds(F.col(m), m))
    agg = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[v.alias(k) for k, v in counters.items()],
        F.count_distinct(F.struct("event_id")).alias("_distinct_ids"),
    )
    passed = F.lit(True)
    for c in AUDIT_COUNTERS:
        passed = passed & (F.col(c) == 0)
    return (
        agg.withColumn("duplicate_event_ids", F.col("total_records") - F.col("_distinct_ids"))
        .select(
            F.lit(source).alias("silver_path"), "total_records", *AUDIT_COUNTERS,
            passed.alias("silver_validation_passed"),
        )
    )
