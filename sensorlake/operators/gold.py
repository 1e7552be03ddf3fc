"""Gold: hourly statistics and anomaly counts, and reports built on them.

The hourly aggregation is a plain ``groupBy`` on the hour label (plus optional extra
keys): Spark aggregates partially on the map side, so only one row per hour per task
crosses the shuffle, however skewed the devices are.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.flags import flag_columns, flag_sum, hour_label
from sensorlake.rules import FLAG_NAMES, GOLD_COLUMNS, GOLD_SCHEMA
from sensorlake.sources.folders import read_version, write_version


def anomaly_flags(silver: DataFrame) -> DataFrame:
    """Each Silver reading with its hour label and six 0/1 anomaly flags."""
    return silver.select("event_id", hour_label(F.col("timestamp")).alias("date_hour"), *[
        v.alias(k) for k, v in flag_columns().items()
    ])


@cache
def _hourly_aggs():
    aggs = [F.count(F.lit(1)).alias("num_events")]
    for m in ("temperature", "humidity", "co2", "battery"):
        aggs += [F.avg(m).alias(f"avg_{m}"), F.max(m).alias(f"max_{m}"), F.min(m).alias(f"min_{m}")]
    aggs += [F.sum(f"anomaly_{n}").cast("bigint").alias(f"num_{n}") for n in FLAG_NAMES]
    return aggs


def hourly_metrics(silver: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The 21-column Gold table per hour label (and per ``keys`` when given)."""
    flagged = silver.select(
        *keys, hour_label(F.col("timestamp")).alias("date_hour"),
        "temperature", "humidity", "co2", "battery",
        *[v.alias(k) for k, v in flag_columns().items()],
    )
    total = sum((F.col(f"num_{n}") for n in FLAG_NAMES[1:]), F.col(f"num_{FLAG_NAMES[0]}"))
    return (
        flagged.groupBy(*keys, "date_hour").agg(*_hourly_aggs())
        .withColumn("total_anomalies", total)
        .select(*keys, *GOLD_COLUMNS)
    )


def write_gold(gold: DataFrame, path: str) -> None:
    """Replace Gold with a new version, unpartitioned and ordered by hour for presentation.

    Readers keep seeing the old version until the new one is complete.
    """
    write_version(gold.orderBy("date_hour"), path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The current version of Gold; no rows if none was ever completed."""
    return read_version(spark, path, GOLD_SCHEMA)


def preview(gold: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` hours with counts, four means and the anomaly total."""
    return gold.select(
        "date_hour", "num_events", "avg_temperature", "avg_humidity", "avg_co2", "avg_battery", "total_anomalies",
    ).orderBy("date_hour").limit(n)


def daily_from_hourly(gold: DataFrame) -> DataFrame:
    """Roll hourly Gold up to days; means are weighted by readings, so equal day means."""
    weighted = {m: F.sum(F.col(f"avg_{m}") * F.col("num_events")) / F.sum("num_events")
                for m in ("temperature", "humidity", "co2", "battery")}
    return (
        gold.groupBy(F.substring("date_hour", 1, 10).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.sum("num_events").alias("num_events"),
            weighted["temperature"].alias("avg_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.min("min_temperature").alias("min_temperature"),
            weighted["humidity"].alias("avg_humidity"),
            weighted["co2"].alias("avg_co2"),
            weighted["battery"].alias("avg_battery"),
            F.sum("num_high_co2").alias("num_high_co2"),
            F.sum("total_anomalies").alias("total_anomalies"),
        )
    )


def top_anomalous_hours(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hours with the most anomaly flags; ties by earlier hour; distinct ranks."""
    top = gold.select("date_hour", "num_events", "total_anomalies").orderBy(
        F.desc("total_anomalies"), F.asc("date_hour")
    ).limit(n)
    order = Window.orderBy(F.desc("total_anomalies"), F.asc("date_hour"))
    return top.select(F.row_number().over(order).alias("rank"), "date_hour", "num_events", "total_anomalies")


def hourly_deltas(gold: DataFrame) -> DataFrame:
    """Hour-over-hour change of mean temperature and CO2 against the previous present hour.

    Gold has one row per hour, so the whole series is small (hours, not readings); a
    single ordered window over it is cheap.
    """
    order = Window.orderBy("date_hour")
    ts = F.to_timestamp("date_hour", "yyyy-MM-dd HH:mm:ss")
    prev_ts = F.lag(ts).over(order)
    return gold.select(
        "date_hour", "avg_temperature", "avg_co2",
        (F.col("avg_temperature") - F.lag("avg_temperature").over(order)).alias("delta_temperature"),
        (F.col("avg_co2") - F.lag("avg_co2").over(order)).alias("delta_co2"),
        ((F.unix_timestamp(ts) - F.unix_timestamp(prev_ts)) / 3600).cast("int").alias("hours_since_previous"),
    )


def refresh_hours(old_gold: DataFrame, silver: DataFrame, changed_hours: DataFrame) -> DataFrame:
    """Recompute the hours in ``changed_hours`` from all their Silver rows and merge into Gold.

    Untouched hours keep their existing rows; recomputed hours replace or add rows.
    Applying the same refresh twice gives the same Gold.
    """
    hours = changed_hours.select("date_hour").distinct()
    scoped = silver.withColumn("date_hour", hour_label(F.col("timestamp"))).join(hours, "date_hour", "left_semi")
    recomputed = hourly_metrics(scoped.drop("date_hour"))
    kept = old_gold.join(hours, "date_hour", "left_anti")
    return kept.select(*GOLD_COLUMNS).unionByName(recomputed.select(*GOLD_COLUMNS))
