"""Per-device reports over Silver: daily metrics, health, rankings, distributions and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.flags import flag_columns, flag_sum
from sensorlake.rules import FLAG_NAMES

# Histogram bin widths per measure.
HISTOGRAM_WIDTHS = {"temperature": 1, "humidity": 5, "co2": 100, "battery": 10}


def device_daily_metrics(silver: DataFrame) -> DataFrame:
    return silver.groupBy("device_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("co2").alias("avg_co2"),
        F.max("co2").alias("max_co2"),
        F.min("battery").alias("min_battery"),
        F.sum(flag_sum()).cast("bigint").alias("anomalies"),
    )


def device_health_summary(silver: DataFrame, classified: DataFrame) -> DataFrame:
    """Activity span, last battery and raw reject rate of every Silver device."""
    # The latest reading wins; among readings at the same latest time the lowest battery.
    per_device = silver.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max(F.struct(F.col("timestamp"), (-F.col("battery")).alias("neg_battery"))).alias("_last"),
    )
    raw_lines = classified.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )
    joined = per_device.join(raw_lines, "device_id", "left")
    return joined.select(
        "device_id", "readings", "first_seen", "last_seen",
        (-F.col("_last.neg_battery")).cast("int").alias("last_battery"),
        F.coalesce("raw_lines", F.lit(0).cast("bigint")).alias("raw_lines"),
        F.coalesce("rejected_lines", F.lit(0).cast("bigint")).alias("rejected_lines"),
        (F.col("rejected_lines") / F.col("raw_lines")).alias("reject_rate"),
    )


def low_battery_devices(health: DataFrame, threshold: int = 20) -> DataFrame:
    return health.where(F.col("last_battery") < threshold).select("device_id", "last_seen", "last_battery")


def device_co2_ranking(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` devices with the most high-CO2 readings (ties by device id)."""
    counts = silver.groupBy("device_id").agg(
        F.count_if(F.col("co2") > 1000).alias("high_co2_readings"),
        F.count(F.lit(1)).alias("readings"),
    ).where(F.col("high_co2_readings") > 0)
    order = [F.desc("high_co2_readings"), F.asc("device_id")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "device_id", "high_co2_readings", "readings",
        (F.col("high_co2_readings") / F.col("readings")).alias("high_co2_share"),
    )


def status_flag_crosstab(silver: DataFrame) -> DataFrame:
    """Device-reported status against the six computed anomaly flags."""
    flags = flag_columns()
    return silver.groupBy("status").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(flags[f"anomaly_{n}"]).cast("bigint").alias(n) for n in FLAG_NAMES],
    )


def measure_histograms(silver: DataFrame) -> DataFrame:
    """Fixed-width histograms of the four measures (bin lower bound = floor(v / w) * w)."""
    pairs = ", ".join(f"'{m}', cast({m} as double)" for m in HISTOGRAM_WIDTHS)
    long = silver.selectExpr(f"stack({len(HISTOGRAM_WIDTHS)}, {pairs}) as (measure, value)")
    width = F.col("measure")
    w = None
    for m, size in HISTOGRAM_WIDTHS.items():
        w = F.when(width == m, F.lit(float(size))) if w is None else w.when(width == m, F.lit(float(size)))
    bin_low = (F.floor(F.col("value") / w) * w).cast("double")
    return long.groupBy("measure", bin_low.alias("bin_low")).agg(F.count(F.lit(1)).alias("readings"))


def device_outliers_zscore(silver: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings whose temperature is more than ``limit`` population standard deviations from their device's mean.

    The per-device statistics are a grouped aggregate joined back on device id, so a
    device with a large share of the readings is handled by a split join partition
    rather than by one window partition.
    """
    stats = silver.groupBy("device_id").agg(
        F.avg("temperature").alias("device_mean"), F.stddev_pop("temperature").alias("device_stddev"),
    )
    joined = silver.select("event_id", "device_id", "timestamp", "temperature").join(stats, "device_id", "inner")
    z = (F.col("temperature") - F.col("device_mean")) / F.col("device_stddev")
    return joined.where(F.col("device_stddev") > 0).select(
        "event_id", "device_id", "timestamp", "temperature", "device_mean", "device_stddev", z.alias("zscore"),
    ).where(F.abs(F.col("zscore")) > limit)
