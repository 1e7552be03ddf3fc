"""Named queries over one landing zone.

Every function takes ``(spark, base)``, where ``base`` is the folder holding the
landing tables (``sensor_lines``, ``deliveries``, ``devices``, ``rooms`` as Parquet),
and returns a DataFrame.  Jobs that write (Bronze, Silver, Gold, reports, the serving
table) write under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import devices as device_ops
from sensorlake.operators import faults, models, quality, raw, recovery, registry, rooms, sequence, silver
from sensorlake.operators import gold as gold_ops
from sensorlake.plans import daily, pipeline
from sensorlake.plans.layers import Layers, StagedLayers
from sensorlake.rules import GOLD_SCHEMA
from sensorlake.session import run_dir, stage
from sensorlake.sources import landing, sinks


# --- raw validation ---------------------------------------------------------------------

def raw_line_scan(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines trimmed as the raw validator reads them; blank lines dropped."""
    return Layers(spark, base).scan


def raw_decode(spark: SparkSession, base: str) -> DataFrame:
    """Each trimmed line decoded as one strict JSON object into the eight reading fields."""
    return Layers(spark, base).decoded


def raw_classified(spark: SparkSession, base: str) -> DataFrame:
    """Each non-blank line with the first raw rule it fails (null when valid)."""
    return raw.classified_view(StagedLayers(spark, base).classified)


def raw_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Run raw validation: write valid and quarantine JSON lines and the eight-counter report."""
    layers = Layers(spark, base)
    loc = pipeline.Locations(run_dir(spark, "raw_validation"))
    return pipeline.validate_raw(spark, layers.feed_lines, loc)


def raw_valid_records(spark: SparkSession, base: str) -> DataFrame:
    """Lines passing all raw rules, with their trimmed text; also written as a JSON lines file."""
    records = stage(spark, raw.valid_records(StagedLayers(spark, base, keep_text=True).classified), "valid")
    sinks.write_text_lines(records, "text", pipeline.Locations(run_dir(spark, "raw_valid")).raw_valid)
    return records


def raw_quarantine_records(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records failing a raw rule (malformed lines excluded); also written as a JSON lines file."""
    records = stage(spark, raw.quarantine_records(StagedLayers(spark, base, keep_text=True).classified), "quarantine")
    sinks.write_text_lines(records, "text", pipeline.Locations(run_dir(spark, "raw_quarantine")).raw_quarantine)
    return records


def raw_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top-level keys of raw records with counts per JSON value type."""
    return raw.field_profile(Layers(spark, base).scan)


# --- Silver -------------------------------------------------------------------------------

def silver_typed(spark: SparkSession, base: str) -> DataFrame:
    return Layers(spark, base).typed


def silver_filtered(spark: SparkSession, base: str) -> DataFrame:
    return Layers(spark, base).filtered


def silver_readings(spark: SparkSession, base: str) -> DataFrame:
    """Land Bronze, build Silver from it, write it partitioned by event date, read it back."""
    layers = Layers(spark, base)
    loc = pipeline.Locations(run_dir(spark, "silver"))
    pipeline.land(layers.feed, loc)
    return pipeline.build_silver(spark, loc)


def silver_audit(spark: SparkSession, base: str) -> DataFrame:
    """Write Silver, audit the written table and write the report (never raises)."""
    layers = Layers(spark, base)
    loc = pipeline.Locations(run_dir(spark, "silver_audit"))
    silver.write_silver(layers.silver, loc.silver)
    return pipeline.audit_silver(spark, loc)


def typed_audit(spark: SparkSession, base: str) -> DataFrame:
    """The Silver audit applied to typed, unfiltered records: what the filters remove."""
    return silver.audit(Layers(spark, base).typed, "silver_typed")


# --- Gold ---------------------------------------------------------------------------------

def anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    return gold_ops.anomaly_flags(Layers(spark, base).silver)


def gold_hourly_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Write hourly Gold over all devices and read it back."""
    loc = pipeline.Locations(run_dir(spark, "gold"))
    gold_ops.write_gold(Layers(spark, base).gold, loc.gold)
    return gold_ops.read_gold(spark, loc.gold)


def gold_preview(spark: SparkSession, base: str) -> DataFrame:
    return gold_ops.preview(Layers(spark, base).gold)


def gold_by_device(spark: SparkSession, base: str) -> DataFrame:
    return gold_ops.hourly_metrics(Layers(spark, base).silver, keys=("device_id",))


def daily_from_gold(spark: SparkSession, base: str) -> DataFrame:
    return gold_ops.daily_from_hourly(Layers(spark, base).gold)


def top_anomalous_hours(spark: SparkSession, base: str) -> DataFrame:
    return gold_ops.top_anomalous_hours(Layers(spark, base).gold)


def hourly_deltas(spark: SparkSession, base: str) -> DataFrame:
    return gold_ops.hourly_deltas(Layers(spark, base).gold)


def layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every layer of one run, one row per layer."""
    layers = StagedLayers(spark, base)
    raw_counts = layers.classified.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(F.col("reason").isNull()).alias("raw_valid"),
        F.count_if(F.col("reason") != "json_errors").alias("raw_quarantine"),
    )
    layer_of_count = F.explode(F.create_map(*[x for c in raw_counts.columns for x in (F.lit(c), F.col(c))]))
    out = raw_counts.select(layer_of_count.alias("layer", "rows"))
    readings = stage(spark, layers.silver, "silver")
    for name, layer in (("feed_lines", layers.feed_lines), ("silver", readings), ("gold", gold_ops.hourly_metrics(readings))):
        out = out.unionByName(layer.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows"))
    return out


# --- per-device reports ------------------------------------------------------------------

def device_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily statistics and anomaly totals per device and UTC date."""
    return device_ops.device_daily_metrics(Layers(spark, base).silver)


def device_health_summary(spark: SparkSession, base: str) -> DataFrame:
    """Activity span, last battery and raw reject rate per Silver device."""
    layers = StagedLayers(spark, base)
    return device_ops.device_health_summary(layers.silver, layers.classified)


def low_battery_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices whose latest reading shows a battery below 20."""
    layers = StagedLayers(spark, base)
    return device_ops.low_battery_devices(device_ops.device_health_summary(layers.silver, layers.classified))


def device_co2_ranking(spark: SparkSession, base: str) -> DataFrame:
    """The twenty devices with the most readings above 1000 ppm CO2."""
    return device_ops.device_co2_ranking(Layers(spark, base).silver)


def status_flag_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Device-reported status against the six computed anomaly flags."""
    return device_ops.status_flag_crosstab(Layers(spark, base).silver)


def measure_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-width histograms of temperature, humidity, CO2 and battery."""
    return device_ops.measure_histograms(Layers(spark, base).silver)


def device_outliers_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Readings more than three standard deviations from their device's mean temperature."""
    return device_ops.device_outliers_zscore(Layers(spark, base).silver)


# --- quality and reconciliation -----------------------------------------------------------

def quality_by_device(spark: SparkSession, base: str) -> DataFrame:
    """The raw quality report broken down by decoded device id."""
    return quality.quality_by_device(StagedLayers(spark, base).classified)


def quality_by_delivery_day(spark: SparkSession, base: str) -> DataFrame:
    """Raw quality per delivery batch day."""
    return quality.quality_by_delivery_day(StagedLayers(spark, base).classified)


def delivery_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every landed file attempt against its announced line count."""
    layers = Layers(spark, base)
    return quality.delivery_reconciliation(layers.deliveries, layers.lines)


def late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Silver readings that arrived in a later day's file than their event day."""
    layers = StagedLayers(spark, base)
    return quality.late_readings(layers.silver_with_seq, layers.decoded)


def validator_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines the raw validator and the Silver build judge differently."""
    layers = StagedLayers(spark, base)
    return quality.validator_disagreements(layers.classified, layers.silver_with_seq)


def duplicate_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Event ids delivered with at least two distinct valid payloads."""
    return quality.duplicate_conflicts(Layers(spark, base).filtered)


def repaired_resends(spark: SparkSession, base: str) -> DataFrame:
    """Readings rejected on first delivery whose later resend made it into Silver."""
    layers = StagedLayers(spark, base)
    return quality.repaired_resends(layers.classified, layers.silver_with_seq)


# --- registry -----------------------------------------------------------------------------

def registry_current(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every registered device."""
    return Layers(spark, base).registry


def readings_with_registry_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each Silver reading with the room and firmware in force at its time."""
    layers = Layers(spark, base)
    return registry.attribute_readings(layers.silver, layers.devices, layers.rooms)


def unregistered_devices(spark: SparkSession, base: str) -> DataFrame:
    """Reporting device ids with no registry entry of the same exact text."""
    layers = Layers(spark, base)
    return registry.unregistered_devices(layers.silver, layers.devices)


def silent_devices(spark: SparkSession, base: str) -> DataFrame:
    """Unretired registered devices silent for over a day before the latest reading, or never heard."""
    layers = Layers(spark, base)
    last_seen = stage(spark, registry.last_readings(layers.silver), "last_readings")
    latest = last_seen.agg(F.max("last_seen")).first()[0]
    return registry.silent_devices(last_seen, layers.registry, latest)


def hourly_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Readings per device and hour against the configured reporting interval."""
    layers = Layers(spark, base)
    return registry.hourly_completeness(layers.silver, layers.registry)


def room_hourly_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly climate statistics per room the registry attributes readings to."""
    return registry.room_hourly_metrics(Layers(spark, base).attributed)


def building_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily air quality per building."""
    return registry.building_daily_rollup(Layers(spark, base).attributed)


def anomaly_rollup_cube(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly counts rolled up over building, room type and date."""
    return registry.anomaly_rollup_cube(Layers(spark, base).attributed)


def device_uptime_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per device in service and day: the share of its expected reading slots that Silver holds."""
    layers = Layers(spark, base)
    readings = stage(spark, layers.silver.select("device_id", "timestamp"), "readings")
    return registry.device_uptime_daily(readings, layers.registry, silver.event_days(readings))


def sensor_bias_by_room(spark: SparkSession, base: str) -> DataFrame:
    """How far each device reads above or below its room's other devices in the same hours."""
    return rooms.sensor_bias(Layers(spark, base).attributed)


def room_occupancy_hours(spark: SparkSession, base: str) -> DataFrame:
    """Which hours each room was in use, estimated from CO2 and temperature."""
    layers = Layers(spark, base)
    return rooms.occupancy_hours(layers.attributed, layers.rooms)


# --- sequences per device -----------------------------------------------------------------

def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps of more than 30 minutes between consecutive readings of a device."""
    return sequence.reading_gaps(Layers(spark, base).silver)


def battery_swaps(spark: SparkSession, base: str) -> DataFrame:
    """Battery rises of 30 points or more between consecutive readings."""
    return sequence.battery_swaps(Layers(spark, base).silver)


def anomaly_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of three or more consecutive readings with the same anomaly flag."""
    return sequence.anomaly_episodes(Layers(spark, base).silver)


def stuck_sensor_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of ten or more readings with identical temperature and humidity."""
    return sequence.stuck_sensor_runs(Layers(spark, base).silver)


def rolling_temperature(spark: SparkSession, base: str) -> DataFrame:
    """15-minute trailing mean temperature per device."""
    return sequence.rolling_temperature(Layers(spark, base).silver)


def gap_fill_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Each device on a whole-minute grid with values carried forward."""
    return sequence.gap_fill_minutes(Layers(spark, base).silver)


def co2_exposure_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Minutes per room and day spent above 1000 ppm CO2, from the minute grid."""
    gridded = sequence.gap_fill_minutes(Layers(spark, base).attributed, extra=("room_code",))
    return sequence.co2_exposure_minutes(gridded)


# --- estimates and samples ---------------------------------------------------------------


# --- models -------------------------------------------------------------------------------

def device_profile_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Devices clustered by their hour-of-day temperature and CO2 profiles."""
    return models.device_profile_clusters(Layers(spark, base).silver)


def battery_depletion_forecast(spark: SparkSession, base: str) -> DataFrame:
    """When each device's battery line since its last swap reaches 20%."""
    layers = Layers(spark, base)
    return models.battery_depletion_forecast(layers.silver, sequence.battery_swaps(layers.silver))


def co2_next_hour_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-hour mean CO2 per room from the trend of its recent hourly means."""
    attributed = Layers(spark, base).attributed.where(F.col("room_code").isNotNull())
    room_hours = attributed.groupBy("room_code", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.avg("co2").alias("avg_co2")
    )
    return models.co2_next_hour_forecast(room_hours)


def reading_anomaly_score(spark: SparkSession, base: str) -> DataFrame:
    """Each Silver reading scored by its distance from the joint distribution of all readings."""
    return models.reading_anomaly_score(stage(spark, Layers(spark, base).silver, "silver"))


def device_robust_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Per device: temperature mean and deviation after trimming 3-sigma outliers to a fixed point."""
    return models.robust_baseline(spark, Layers(spark, base).silver, run_dir(spark, "robust_baseline"))


# --- fault injection ----------------------------------------------------------------------

def inject_faults(spark: SparkSession, base: str) -> DataFrame:
    """Silver readings dirtied reproducibly with the eight fault kinds."""
    return faults.inject_faults(Layers(spark, base).silver)


def inject_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Faulted readings plus exact copies of about one in 97, with an arrival order."""
    return faults.inject_duplicates(faults.inject_faults(Layers(spark, base).silver))


def injection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total, faulty, copied and clean counts of the injected data set."""
    injected = faults.inject_duplicates(faults.inject_faults(Layers(spark, base).silver))
    return faults.injection_summary(injected)


# --- landing, refresh and publication steps -----------------------------------------------

SERVING_TABLE = "serving.iot_hourly_metrics"


def _midpoint_seq(feed_df: DataFrame) -> int:
    """An arrival_seq near the middle of the feed (0 if empty), used as the cutoff between two batches."""
    return int((feed_df.approxQuantile("arrival_seq", [0.5], 0.001) or [0])[0])


def bronze_landing(spark: SparkSession, base: str) -> DataFrame:
    """Land the feed into Bronze text partitions by batch date and read Bronze back."""
    layers = Layers(spark, base)
    loc = pipeline.Locations(run_dir(spark, "bronze"))
    pipeline.land(layers.feed, loc)
    return landing.read_bronze(spark, loc.bronze)


def daily_batch_runs(spark: SparkSession, base: str) -> DataFrame:
    """Land Bronze, merge it day by day into Silver and Gold and return the log of the runs."""
    return _caught_up(spark, base, "daily").log()


def gold_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state of every Gold hour, with the batch dates between which it was current."""
    return _caught_up(spark, base, "gold_history").gold_history()


def _caught_up(spark: SparkSession, base: str, name: str) -> daily.DailyTables:
    loc = pipeline.Locations(run_dir(spark, name))
    pipeline.land(Layers(spark, base).feed, loc)
    return daily.catch_up(spark, loc.bronze, f"{loc.root}/daily")


def gold_publish(spark: SparkSession, base: str) -> DataFrame:
    """Write Gold and publish it to the serving table, replacing its contents."""
    layers = Layers(spark, base)
    loc = pipeline.Locations(run_dir(spark, "gold_publish"))
    gold_ops.write_gold(layers.gold, loc.gold)
    return pipeline.publish(spark, loc, SERVING_TABLE)


def gold_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Export Gold as one CSV file with a header, then read the file back."""
    layers = Layers(spark, base)
    loc = pipeline.Locations(run_dir(spark, "gold_csv"))
    sinks.write_csv_with_header(layers.gold, loc.gold_csv, order_by="date_hour")
    return sinks.read_csv_with_header(spark, loc.gold_csv, GOLD_SCHEMA)


def raw_to_serving_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """The whole job, raw feed to serving table, in order."""
    return pipeline.run(spark, base, run_dir(spark, "end_to_end"), SERVING_TABLE)


def silver_date_range(spark: SparkSession, base: str, first_day: str | None = None,
                      last_day: str | None = None) -> DataFrame:
    """Write Silver, then read back only the partitions of an event-date range.

    Without dates the range is the middle third of the days Silver covers; with one of them it
    is open on the other side.
    """
    layers = Layers(spark, base)
    loc = pipeline.Locations(run_dir(spark, "silver_range"))
    silver.write_silver(layers.silver, loc.silver)
    if first_day is None or last_day is None:
        span = silver.read_silver(spark, loc.silver).agg(
            F.min(F.make_date("year", "month", "day")).alias("lo"),
            F.max(F.make_date("year", "month", "day")).alias("hi"),
        ).first()
        if span.lo is None:
            return silver.read_silver(spark, loc.silver)
        third = (span.hi - span.lo) / 3 if first_day is None and last_day is None else timedelta(0)
        first_day, last_day = first_day or str(span.lo + third), last_day or str(span.hi - third)
    return silver.read_silver_range(spark, loc.silver, first_day, last_day)
