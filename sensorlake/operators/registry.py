"""The device registry: current versions, as-of attribution of readings, and room rollups.

The registry export holds one row per version of a device.  Readings are attributed to
the version in force at their time with an interval join: each version becomes a
validity interval ``[updated_at, next updated_at)`` and readings join on the exact
device id plus ``valid_from <= timestamp < valid_to``.  Each reading matches at most one
interval, so the join never multiplies rows; a device that sends a large share of the
readings only makes one join partition heavy, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.flags import flag_sum, hour_label

_TIE_ORDER = ("room_code", "model", "firmware", "sample_seconds", "installed_at", "retired_at")
_REGISTRY_COLUMNS = ("device_id", "room_code", "model", "firmware", "sample_seconds", "installed_at", "retired_at", "updated_at")

# The current registry version of each device, stated in plain SQL over the ``devices`` table.
REGISTRY_CURRENT_SQL = """
SELECT device_id, room_code, model, firmware, sample_seconds, installed_at, retired_at, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_id
        ORDER BY updated_at DESC NULLS LAST, room_code ASC NULLS FIRST, model ASC NULLS FIRST,
                 firmware ASC NULLS FIRST, sample_seconds ASC NULLS FIRST,
                 installed_at ASC NULLS FIRST, retired_at ASC NULLS FIRST
    ) AS pick
    FROM (SELECT DISTINCT device_id, room_code, model, firmware, sample_seconds,
                          installed_at, retired_at, updated_at FROM devices) AS versions
) AS ranked
WHERE pick = 1
"""


def _one_version_per_update(devices: DataFrame) -> DataFrame:
    """One row per (device_id, updated_at): exact copies collapse; ties take the first by the tie order."""
    order = Window.partitionBy("device_id", "updated_at").orderBy(*[F.col(c).asc_nulls_first() for c in _TIE_ORDER])
    return (
        devices.select(*_REGISTRY_COLUMNS).withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1).drop("_rank")
    )


def registry_current(devices: DataFrame) -> DataFrame:
    """The current (latest ``updated_at``) version of every device id."""
    versions = _one_version_per_update(devices)
    latest = Window.partitionBy("device_id").orderBy(F.col("updated_at").desc())
    return (
        versions.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
        .select(*_REGISTRY_COLUMNS)
    )


def version_intervals(devices: DataFrame) -> DataFrame:
    """Each registry version with the time range it was in force: ``[valid_from, valid_to)``."""
    versions = _one_version_per_update(devices)
    following = Window.partitionBy("device_id").orderBy("updated_at")
    return versions.select(
        "device_id", "room_code", "firmware", "sample_seconds",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(following).alias("valid_to"),
    )


def attribute_readings(silver: DataFrame, devices: DataFrame, rooms: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each Silver reading with the room, building, room type and firmware in force at its time.

    ``rooms`` is a fixed-size catalogue, so it is broadcast; the registry intervals are
    joined by device id with the time range as a join condition.
    """
    intervals = version_intervals(devices).alias("v")
    r = silver.select("event_id", "device_id", "timestamp", *keep).alias("r")
    cond = (
        (F.col("r.device_id") == F.col("v.device_id"))
        & (F.col("r.timestamp") >= F.col("v.valid_from"))
        & (F.col("v.valid_to").isNull() | (F.col("r.timestamp") < F.col("v.valid_to")))
    )
    attributed = r.join(intervals, cond, "left").select(
        *[F.col(f"r.{c}") for c in ("event_id", "device_id", "timestamp", *keep)],
        F.col("v.room_code").alias("room_code"), F.col("v.firmware").alias("firmware"),
    )
    catalogue = F.broadcast(rooms.select("room_code", "building", "room_type"))
    return attributed.join(catalogue, "room_code", "left").select(
        "event_id", "device_id", "timestamp", "room_code", "building", "room_type", "firmware", *keep,
    )


def unregistered_devices(silver: DataFrame, devices: DataFrame) -> DataFrame:
    """Silver device ids that match no registry id exactly, with their activity span."""
    per_device = silver.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
    )
    registered = devices.select("device_id").distinct()
    return per_device.join(registered, "device_id", "left_anti")


def last_readings(silver: DataFrame) -> DataFrame:
    """When each device was last heard: ``device_id, last_seen``."""
    return silver.groupBy("device_id").agg(F.max("timestamp").alias("last_seen"))


def silent_devices(last_seen: DataFrame, current: DataFrame, latest_reading) -> DataFrame:
    """Unretired registry devices with no reading within 24 hours of ``latest_reading`` (or none at all)."""
    active = current.where(F.col("retired_at").isNull()).select("device_id", "room_code")
    joined = active.join(last_seen, "device_id", "left")
    h = F.lit(latest_reading).cast("timestamp")
    silent_hours = (F.unix_micros(h) - F.unix_micros("last_seen")) / F.lit(3_600_000_000)
    return joined.select("device_id", "room_code", "last_seen", silent_hours.alias("silent_hours")).where(
        F.col("last_seen").isNull() | (F.col("silent_hours") > 24)
    )


def hourly_completeness(silver: DataFrame, current: DataFrame) -> DataFrame:
    """Readings per device and hour against what its configured interval promises."""
    counts = silver.groupBy("device_id", hour_label(F.col("timestamp")).alias("date_hour")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    joined = counts.join(current.select("device_id", "sample_seconds"), "device_id", "left")
    expected = F.when(F.col("sample_seconds") > 0, F.lit(3600.0) / F.col("sample_seconds"))
    return joined.select(
        "device_id", "date_hour", "readings", "sample_seconds", expected.alias("expected"),
        (F.col("readings") / expected).alias("completeness"),
    )


def device_uptime_daily(readings: DataFrame, current: DataFrame, days: list) -> DataFrame:
    """Per device in service and day: the share of its expected reading slots that hold a reading.

    ``days`` are the calendar days to report.  A day's slots follow the device's own interval from
    its first reading of the day, so small jitter costs nothing and readings in one slot count once.
    """
    day_start = F.unix_micros(F.col("event_date").cast("timestamp")) / 1e6
    day_end = F.unix_micros(F.date_add("event_date", 1).cast("timestamp")) / 1e6
    installed, retired = F.unix_micros("installed_at") / 1e6, F.unix_micros("retired_at") / 1e6
    in_service = F.least(day_end, retired) - F.greatest(day_start, installed)
    expected = (
        current.where(F.col("sample_seconds") > 0)
        .withColumn("event_date", F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")))
        .where(in_service > 0)
        .select("device_id", "event_date", F.ceil(in_service / F.col("sample_seconds")).alias("expected_slots"))
    )
    dated = readings.select("device_id", "timestamp", F.to_date("timestamp").alias("event_date"))
    first = F.min("timestamp").over(Window.partitionBy("device_id", "event_date"))
    since = (F.unix_micros("timestamp") - F.unix_micros("_first")) / 1e6
    slots = (
        dated.withColumn("_first", first).join(current.select("device_id", "sample_seconds"), "device_id")
        .where(F.col("sample_seconds") > 0)
        .groupBy("device_id", "event_date")
        .agg(F.count_distinct(F.floor(since / F.col("sample_seconds") + 0.5)).alias("_slots"))
    )
    held = F.least(F.coalesce("_slots", F.lit(0)), F.col("expected_slots")).cast("bigint")
    return expected.join(slots, ["device_id", "event_date"], "left").select(
        "device_id", "event_date", "expected_slots", held.alias("held_slots"), (held / F.col("expected_slots")).alias("uptime"),
    )


def room_hourly_metrics(attributed: DataFrame) -> DataFrame:
    """Hourly statistics per attributed room (null room for unattributed readings).

    ``attributed`` carries the measures (see ``attribute_readings(keep=...)``).
    """
    return attributed.groupBy("room_code", hour_label(F.col("timestamp")).alias("date_hour")).agg(
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("num_events"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("co2").alias("avg_co2"),
        F.max("co2").alias("max_co2"),
        F.count_if(F.col("co2") > 1000).alias("num_high_co2"),
        F.sum(flag_sum()).cast("bigint").alias("total_anomalies"),
    )


def building_daily_rollup(attributed: DataFrame) -> DataFrame:
    """Daily air quality per building (null building for unattributed readings)."""
    agg = attributed.groupBy("building", F.to_date("timestamp").alias("date")).agg(
        F.count_distinct("room_code").alias("rooms"),
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("num_events"),
        F.avg("co2").alias("avg_co2"),
        F.max("co2").alias("max_co2"),
        F.count_if(F.col("co2") > 1000).alias("_high"),
    )
    return agg.withColumn("high_co2_share", F.col("_high") / F.col("num_events")).drop("_high")


def anomaly_rollup_cube(attributed: DataFrame) -> DataFrame:
    """Anomaly counts rolled up over building → room type → date, with every subtotal level."""
    rolled = attributed.rollup("building", "room_type", F.to_date("timestamp").alias("date")).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("num_events"),
        F.sum(flag_sum()).cast("bigint").alias("total_anomalies"),
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), "building", "room_type", "date", "num_events", "total_anomalies")
