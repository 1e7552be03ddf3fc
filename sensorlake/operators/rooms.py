"""Comparisons inside rooms: sensors that read off their neighbours, and hours a room was in use.

Both start from one row per room, hour and device, so a device that sends a third of all
readings weighs no more than its neighbours and is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.flags import hour_label

#: CO2 a person breathes out, in cubic metres an hour, and the height taken for every room.
CO2_PER_PERSON = 0.0187
ROOM_HEIGHT_M = 3.0


def _device_hours(attributed: DataFrame) -> DataFrame:
    return attributed.where(F.col("room_code").isNotNull()).groupBy(
        "room_code", hour_label(F.col("timestamp")).alias("date_hour"), "device_id",
    ).agg(F.avg("temperature").alias("temperature"), F.avg("co2").alias("co2"))


def sensor_bias(attributed: DataFrame) -> DataFrame:
    """How far each device reads above or below the other devices of its room in the same hours.

    An hour's bias is the device's mean minus the plain mean of the others' means; the result is
    the median over the hours that had another device.  Medians within 1e-6 of zero are 0.
    """
    means = _device_hours(attributed)
    rooms = means.groupBy("room_code", "date_hour").agg(
        F.count(F.lit(1)).alias("_devices"), F.sum("temperature").alias("_temperature"), F.sum("co2").alias("_co2"),
    ).where(F.col("_devices") > 1)
    joined = means.join(rooms, ["room_code", "date_hour"])

    def bias(measure: str) -> F.Column:
        others = (F.col(f"_{measure}") - F.col(measure)) / (F.col("_devices") - 1)
        median = F.median(F.col(measure) - others)
        return F.when(F.abs(median) <= 1e-6, F.lit(0.0)).otherwise(median).alias(f"{measure}_bias")

    return joined.groupBy("device_id", "room_code").agg(F.count(F.lit(1)).alias("hours"), bias("temperature"), bias("co2"))


def occupancy_hours(attributed: DataFrame, rooms: DataFrame, air_changes: float = 1.0, in_use_ppm: float = 200.0) -> DataFrame:
    """Whether each room was in use in each hour that has readings, from its CO2 and temperature.

    An empty room's CO2 and temperature are taken as the lowest tenth of its hours.  People add
    CO2 as fast as it rises plus what ventilation carries off (``air_changes`` room volumes an
    hour).  A room is in use when that source reaches ``in_use_ppm`` an hour, or half of it while
    the room is also at least half a degree warmer than when empty.  ``people`` turns the source
    into a head count by the room's volume (null where its area is unknown).
    """
    hours = _device_hours(attributed).groupBy("room_code", "date_hour").agg(
        F.avg("temperature").alias("avg_temperature"), F.avg("co2").alias("avg_co2"),
    )
    empty = hours.groupBy("room_code").agg(
        F.percentile_approx("avg_co2", 0.1).alias("_co2"), F.percentile_approx("avg_temperature", 0.1).alias("_temperature"),
    )
    at = F.unix_timestamp("date_hour", "yyyy-MM-dd HH:mm:ss")
    before = Window.partitionBy("room_code").orderBy("date_hour")  # one row an hour
    follows = at - F.lag(at).over(before) == 3600
    rise = F.when(follows, F.col("avg_co2") - F.lag("avg_co2").over(before)).otherwise(0.0)
    source = F.greatest(F.lit(0.0), F.col("_rise") + air_changes * (F.col("avg_co2") - F.col("_co2")))
    warmer = F.col("avg_temperature") >= F.col("_temperature") + 0.5
    people = F.col("co2_source_ppm") * 1e-6 * F.col("area_m2") * ROOM_HEIGHT_M / CO2_PER_PERSON
    return (
        hours.withColumn("_rise", rise).join(empty, "room_code")
        .join(rooms.select("room_code", "building", "room_type", "area_m2"), "room_code", "left")
        .withColumn("co2_source_ppm", source)
        .select(
            "room_code", "building", "room_type", "date_hour", "avg_temperature", "avg_co2", "co2_source_ppm",
            ((F.col("co2_source_ppm") >= in_use_ppm) | ((F.col("co2_source_ppm") >= in_use_ppm / 2) & warmer)).alias("in_use"),
            people.alias("people"),
        )
    )
