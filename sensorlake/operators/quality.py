"""Quality breakdowns and reconciliations across the raw and Silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.landing import superseded_flags

_REASONS = ("duplicates", "null_or_bad_timestamps", "out_of_range_values", "missing_mandatory", "json_errors")


def quality_by_device(classified: DataFrame) -> DataFrame:
    """The raw quality report per decoded device_id (null ids, malformed lines included, form one group)."""
    return classified.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("reason").isNull()).alias("valid_records"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in _REASONS],
    )


def quality_by_delivery_day(classified_with_delivery: DataFrame) -> DataFrame:
    """Raw quality per delivery batch day; duplicates are judged over the whole feed first."""
    agg = classified_with_delivery.groupBy("batch_date").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("reason").isNull()).alias("valid_records"),
        F.count_if(F.col("reason") == "json_errors").alias("json_errors"),
        F.count_if(F.col("reason") == "duplicates").alias("duplicates"),
    )
    return agg.select(
        "batch_date", "files", "total_records", "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        "json_errors", "duplicates",
        (F.col("valid_records") / F.col("total_records")).alias("valid_rate"),
    )


# Every file attempt against its announced line count, stated in plain SQL over
# ``deliveries`` and ``sensor_lines``.
DELIVERY_RECONCILIATION_SQL = """
WITH landed AS (
    SELECT delivery_id, count(*) AS landed_lines FROM sensor_lines GROUP BY delivery_id
)
SELECT d.delivery_id, d.source_file, d.attempt,
       d.attempt < max(d.attempt) OVER (PARTITION BY d.source_file) AS superseded,
       d.declared_lines,
       coalesce(l.landed_lines, 0) AS landed_lines,
       CASE WHEN d.declared_lines IS NULL THEN 'undeclared'
            WHEN coalesce(l.landed_lines, 0) = d.declared_lines THEN 'complete'
            WHEN coalesce(l.landed_lines, 0) < d.declared_lines THEN 'short'
            ELSE 'long' END AS status
FROM deliveries AS d LEFT JOIN landed AS l ON d.delivery_id = l.delivery_id
"""


def delivery_reconciliation(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file attempt against its announced line count; superseded attempts flagged."""
    landed = lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("landed_lines"))
    flagged = superseded_flags(deliveries)
    out = flagged.join(landed, "delivery_id", "left").withColumn(
        "landed_lines", F.coalesce(F.col("landed_lines"), F.lit(0).cast("bigint"))
    )
    status = (
        F.when(F.col("declared_lines").isNull(), F.lit("undeclared"))
        .when(F.col("landed_lines") == F.col("declared_lines"), F.lit("complete"))
        .when(F.col("landed_lines") < F.col("declared_lines"), F.lit("short"))
        .otherwise(F.lit("long"))
    )
    return out.select(
        "delivery_id", "source_file", "attempt", "superseded", "declared_lines", "landed_lines",
        status.alias("status"),
    )


def late_readings(silver_with_seq: DataFrame, delivered: DataFrame) -> DataFrame:
    """Silver readings that came in a later day's file than the day they were measured.

    ``delivered`` gives the ``batch_date`` and ``landed_at`` of every line by ``arrival_seq``.
    """
    deliveries = delivered.select("arrival_seq", "batch_date", "landed_at")
    joined = silver_with_seq.join(deliveries, "arrival_seq", "inner")
    event_date = F.to_date("timestamp")
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("bigint")
    return joined.where(F.col("batch_date") > event_date).select(
        "event_id", "device_id", "timestamp", "batch_date",
        F.datediff("batch_date", event_date).alias("days_late"),
        "landed_at", delay.alias("delay_seconds"),
    )


def validator_disagreements(classified: DataFrame, silver_with_seq: DataFrame) -> DataFrame:
    """Feed lines where the raw validator and the Silver build disagree."""
    kept = silver_with_seq.select("arrival_seq", F.lit(True).alias("in_silver"))
    joined = classified.select("arrival_seq", "event_id", "reason").join(kept, "arrival_seq", "left")
    out = joined.select(
        "arrival_seq", "event_id",
        F.col("reason").isNull().alias("raw_valid"),
        F.coalesce(F.col("in_silver"), F.lit(False)).alias("in_silver"),
        "reason",
    )
    return out.where(F.col("raw_valid") != F.col("in_silver"))


def duplicate_conflicts(filtered: DataFrame) -> DataFrame:
    """Event ids whose valid rows carry at least two distinct payloads."""
    payload = F.struct("device_id", "timestamp", "temperature", "humidity", "co2", "battery", "status")
    per_payload = filtered.groupBy("event_id", payload.alias("_payload")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("arrival_seq").alias("_first"),
        F.max("arrival_seq").alias("_last"),
    )
    return (
        per_payload.groupBy("event_id").agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("payloads"),
            F.min("_first").alias("first_arrival_seq"),
            F.max("_last").alias("last_arrival_seq"),
        )
        .where(F.col("payloads") >= 2)
        .select("event_id", F.col("rows").cast("bigint"), "payloads", "first_arrival_seq", "last_arrival_seq")
    )


def repaired_resends(classified: DataFrame, silver_with_seq: DataFrame) -> DataFrame:
    """Event ids whose claiming line failed on values and whose Silver row came later."""
    claims = classified.where(
        F.col("reason").isNull() | ~F.col("reason").isin("json_errors", "missing_mandatory")
    )
    first = claims.groupBy("event_id").agg(F.min(F.struct("arrival_seq", "reason")).alias("_first"))
    first = first.select(
        "event_id", F.col("_first.reason").alias("first_reason"), F.col("_first.arrival_seq").alias("first_arrival_seq"),
    ).where(F.col("first_reason").isin("null_or_bad_timestamps", "out_of_range_values"))
    kept = silver_with_seq.select("event_id", F.col("arrival_seq").alias("silver_arrival_seq"))
    return (
        first.join(kept, "event_id", "inner")
        .where(F.col("silver_arrival_seq") > F.col("first_arrival_seq"))
        .select("event_id", "first_reason", "first_arrival_seq", "silver_arrival_seq")
    )
