"""The batch job, step by step: raw validation, Bronze, Silver, audit, Gold, publication.

Each step reads its input location and writes its output location (any Hadoop URI),
so the job can be restarted from any step: rerunning a step replaces exactly what it
wrote before.  Only sinks run Spark actions; reports reach the driver as one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators import gold as gold_ops
from sensorlake.operators import raw, silver
from sensorlake.rules import REPORT_COLUMNS
from sensorlake.session import pin_utc, stage
from sensorlake.sources import landing, sinks, tables

RAW_REPORT_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in REPORT_COLUMNS])

AUDIT_SCHEMA = T.StructType(
    [T.StructField("silver_path", T.StringType()), T.StructField("total_records", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in (
        "null_event_id", "null_device_id", "null_timestamp", "bad_temperature", "bad_humidity",
        "bad_co2", "bad_battery", "duplicate_event_ids")]
    + [T.StructField("silver_validation_passed", T.BooleanType())]
)

_REASONS = ("duplicates", "null_or_bad_timestamps", "out_of_range_values", "missing_mandatory", "json_errors")


@dataclass(frozen=True)
class Locations:
    """Where one run reads and writes; every entry is a URI on any Hadoop filesystem."""

    root: str

    @property
    def raw_split(self) -> str:
        """Valid and quarantined JSON lines, as ``outcome=valid`` and ``outcome=quarantine``."""
        return f"{self.root}/raw/split"

    @property
    def raw_valid(self) -> str:
        return f"{self.raw_split}/outcome=valid"

    @property
    def raw_quarantine(self) -> str:
        return f"{self.raw_split}/outcome=quarantine"

    @property
    def raw_report(self) -> str:
        return f"{self.root}/raw/quality_report"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def arrivals(self) -> str:
        """The index of first arrivals."""
        return f"{self.root}/arrivals"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def silver_audit(self) -> str:
        return f"{self.root}/reports/silver_audit"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def gold_csv(self) -> str:
        return f"{self.root}/exports/gold_csv"


def validate_raw(spark: SparkSession, feed_lines: DataFrame, loc: Locations) -> DataFrame:
    """Classify the feed, write the valid and quarantine JSON lines and the report.

    The feed is parsed once, into a table that the duplicate rule reads twice.  The report
    counters are observed on the same pass that writes both files (two outcome partitions of
    one write).  Malformed lines are counted but written nowhere.
    """
    classified = raw.classify(stage(spark, raw.decode(raw.line_scan(feed_lines), keep_text=True), "decoded"))
    obs = Observation("raw_quality")
    observed = classified.observe(
        obs,
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("reason").isNull()).alias("valid_records"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in _REASONS],
    )
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    split = observed.where(F.coalesce(F.col("reason"), F.lit("")) != "json_errors").select(
        "text", outcome.alias("outcome")
    )
    sinks.write_text_lines(split, "text", loc.raw_split, partition_by=("outcome",))
    metrics = dict(obs.get)
    metrics["invalid_records"] = metrics["total_records"] - metrics["valid_records"]
    sinks.write_report(sinks.report_frame(spark, metrics, RAW_REPORT_SCHEMA), loc.raw_report)
    return sinks.read_report(spark, loc.raw_report, RAW_REPORT_SCHEMA)


def land(feed_df: DataFrame, loc: Locations) -> None:
    landing.land_bronze(feed_df, loc.bronze)


def build_silver(spark: SparkSession, loc: Locations) -> DataFrame:
    """Bronze (explicit schema) → typed → filtered → earliest per event id → Silver Parquet."""
    bronze = landing.read_bronze(spark, loc.bronze)
    decoded = raw.decode(raw.line_scan(bronze))
    readings = silver.readings(silver.filtered(silver.typed(decoded)))
    silver.write_silver(readings, loc.silver)
    return silver.read_silver(spark, loc.silver)


def audit_silver(spark: SparkSession, loc: Locations, fail_on_error: bool = False) -> DataFrame:
    """Audit the written Silver and write the report; a failed audit only fails when asked."""
    report = silver.audit(silver.read_silver(spark, loc.silver), loc.silver)
    sinks.write_report(report, loc.silver_audit)
    written = sinks.read_report(spark, loc.silver_audit, AUDIT_SCHEMA)
    if fail_on_error and not written.first()["silver_validation_passed"]:
        raise RuntimeError(f"Silver audit failed for {loc.silver}")
    return written


def build_gold(spark: SparkSession, loc: Locations) -> DataFrame:
    gold = gold_ops.hourly_metrics(silver.read_silver(spark, loc.silver))
    gold_ops.write_gold(gold, loc.gold)
    return gold_ops.read_gold(spark, loc.gold)


def publish(spark: SparkSession, loc: Locations, table: str, jdbc_url: str | None = None,
            properties: dict | None = None) -> DataFrame:
    """Replace the serving table with Gold; refuses (and touches nothing) when Gold is empty."""
    gold = gold_ops.read_gold(spark, loc.gold)
    sinks.publish_table(gold, table, jdbc_url, properties, column_types="date_hour VARCHAR(19)",
                        location=f"{loc.root}/serving")
    if jdbc_url:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.table(table)


STEPS = ("validate_raw", "land", "silver", "audit", "gold", "publish")


def run(spark: SparkSession, landing_base: str, output_root: str, table: str,
        jdbc_url: str | None = None, properties: dict | None = None, start_at: str = "validate_raw") -> DataFrame:
    """The whole job in order, optionally resuming at ``start_at``.

    Silver is built from Bronze, never from the raw valid split.  The audit reports and
    never blocks the run.  Every step overwrites its own outputs, so a rerun from any
    step gives the same results everywhere.
    """
    pin_utc(spark)
    loc = Locations(output_root.rstrip("/"))
    lines = tables.sensor_lines(spark, landing_base)
    deliveries = tables.deliveries(spark, landing_base)
    todo = STEPS[STEPS.index(start_at):]
    if "validate_raw" in todo:
        validate_raw(spark, landing.feed_lines(lines, deliveries), loc)
    if "land" in todo:
        land(landing.feed(lines, deliveries), loc)
    if "silver" in todo:
        build_silver(spark, loc)
    if "audit" in todo:
        audit_silver(spark, loc)
    if "gold" in todo:
        build_gold(spark, loc)
    return publish(spark, loc, table, jdbc_url, properties)
