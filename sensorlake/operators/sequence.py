"""Sequence operators over each device's readings in time order, split by day.

Gaps, battery swaps, episodes, stuck runs, rolling means and minute grids all need the
readings of one device in order.  A plain window partitioned by device would send a
device that produces a third of all readings to a single task, so every operator here
partitions by ``(device, day)`` instead and stitches the days together:

* ``previous_values``: each day is windowed on its own; the first reading of a day takes
  its "previous" values from the last reading of the device's latest earlier day, found
  on a small per-(device, day) table of day tails.
* ``carry_forward``: the last non-null value at or before each row, with the same
  per-day tails carrying values across day boundaries.
* ``rolling_window``: each day is extended with the readings of the preceding window
  length (a halo) so a trailing time window never needs another partition.

The per-(device, day) tables have one row per device-day, far smaller than the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.rules import ANOMALY_FLAGS

DAY_SECONDS = 86_400


def _day_bucket(ts: str) -> Column:
    return F.to_date(F.col(ts))


def previous_values(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    bucket_of: str = "timestamp") -> DataFrame:
    """Add ``prev_<c>`` for every ``c`` in ``cols``: the values of the previous row in
    ``key`` partitions ordered by ``order`` (null for a key's first row).

    ``order`` must be unique within a key and its first column must be ``bucket_of``'s
    time (so day buckets are in sequence order).
    """
    key, order, cols = list(key), list(order), list(cols)
    b = df.withColumn("_bucket", _day_bucket(bucket_of))
    day = Window.partitionBy(*key, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(day))
    for c in cols:
        b = b.withColumn(f"prev_{c}", F.lag(c).over(day))
    # The day's last row: its order columns first (so ``max`` picks it), then the values.
    tail_fields = list(dict.fromkeys([*order, *cols]))
    tails = b.groupBy(*key, "_bucket").agg(F.max(F.struct(*tail_fields)).alias("_tail"))
    days = Window.partitionBy(*key).orderBy("_bucket")
    carry = tails.select(*key, "_bucket", F.lag("_tail").over(days).alias("_carry"))
    joined = b.join(carry, [*key, "_bucket"], "left")
    for c in cols:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}"))
        )
    return joined.drop("_bucket", "_rn", "_carry")


def carry_forward(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket_of: str = "timestamp") -> DataFrame:
    """Replace each ``c`` in ``cols`` by its last non-null value at or before the row
    (within ``key``, in ``order``), carrying values across day buckets."""
    key, order, cols = list(key), list(order), list(cols)
    b = df.withColumn("_bucket", _day_bucket(bucket_of))
    upto = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        b = b.withColumn(f"_in_{c}", F.last(c, ignorenulls=True).over(upto))
    tails = b.groupBy(*key, "_bucket").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(f"_tail_{c}") for c in cols
    ])
    before = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*key, "_bucket", *[
        F.last(F.col(f"_tail_{c}.v"), ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols
    ])
    joined = b.join(carry, [*key, "_bucket"], "left")
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")))
    return joined.drop("_bucket", *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def rolling_window(df: DataFrame, key: str, ts: str, seconds: int, aggs: dict[str, Column]) -> DataFrame:
    """Trailing time-window aggregates over ``[t - seconds, t]`` per ``key`` (ties included).

    Each row is processed in its own day; readings are also copied into every later day
    that their ``seconds`` reach, as a halo that is used for windows but not output.
    """
    secs = F.unix_seconds(F.col(ts))
    base = df.withColumn("_secs", secs).withColumn("_bucket", F.floor(F.col("_secs") / DAY_SECONDS))
    home = base.withColumn("_home", F.lit(True))
    last = F.floor((F.col("_secs") + seconds) / DAY_SECONDS)
    reaching = base.where(last > F.col("_bucket"))
    halo = reaching.withColumn("_bucket", F.explode(F.sequence(F.col("_bucket") + 1, last))).withColumn("_home", F.lit(False))
    window = Window.partitionBy(key, "_bucket").orderBy("_secs").rangeBetween(-seconds, 0)
    out = home.unionByName(halo).select("*", *[agg.over(window).alias(name) for name, agg in aggs.items()])
    return out.where("_home").drop("_secs", "_bucket", "_home")


def reading_gaps(silver: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    prev = previous_values(
        silver.select("device_id", "timestamp", "event_id"), ["device_id"], ["timestamp", "event_id"], ["timestamp"],
    )
    gap = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1_000_000)
    return prev.where(gap > min_gap_seconds).select(
        "device_id", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.cast("bigint").alias("gap_seconds"), F.col("event_id").alias("after_event_id"),
    )


def battery_swaps(silver: DataFrame, min_rise: int = 30) -> DataFrame:
    prev = previous_values(
        silver.select("device_id", "timestamp", "event_id", "battery"),
        ["device_id"], ["timestamp", "event_id"], ["timestamp", "event_id", "battery"],
    )
    return prev.where(F.col("battery") - F.col("prev_battery") >= min_rise).select(
        "device_id", F.col("prev_event_id").alias("before_event_id"), F.col("event_id").alias("after_event_id"),
        F.col("prev_timestamp").alias("before_at"), F.col("timestamp").alias("after_at"),
        F.col("prev_battery").alias("battery_before"), F.col("battery").alias("battery_after"),
    )


def anomaly_episodes(silver: DataFrame, min_readings: int = 3) -> DataFrame:
    """Maximal runs of consecutive readings of a device with one anomaly flag set."""
    flags = {f.name: (F.col(f.measure) < f.threshold) if f.op == "<" else (F.col(f.measure) > f.threshold)
             for f in ANOMALY_FLAGS}
    flagged = silver.select("device_id", "timestamp", "event_id", *[c.alias(f"f_{n}") for n, c in flags.items()])
    prev = previous_values(flagged, ["device_id"], ["timestamp", "event_id"], [f"f_{n}" for n in flags])
    marked = prev.select("device_id", "timestamp", "event_id", *[
        F.when(F.col(f"f_{n}") & ~F.coalesce(F.col(f"prev_f_{n}"), F.lit(False)),
               F.struct("timestamp", "event_id")).alias(f"s_{n}") for n in flags
    ], *[F.col(f"f_{n}") for n in flags])
    runs = carry_forward(marked, ["device_id"], ["timestamp", "event_id"], [f"s_{n}" for n in flags])
    members = F.array(*[
        F.when(F.col(f"f_{n}"), F.struct(F.lit(n).alias("kind"), F.col(f"s_{n}").alias("start"))) for n in flags
    ])
    exploded = runs.select("device_id", "timestamp", F.explode(F.filter(members, lambda m: m.isNotNull())).alias("m"))
    return (
        exploded.groupBy("device_id", F.col("m.kind").alias("kind"), F.col("m.start").alias("start"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("ended_at"))
        .where(F.col("readings") >= min_readings)
        .select("device_id", "kind", F.col("start.event_id").alias("first_event_id"),
                F.col("start.timestamp").alias("started_at"), "ended_at", "readings")
    )


def stuck_sensor_runs(silver: DataFrame, min_readings: int = 10) -> DataFrame:
    """Maximal runs of readings of a device with exactly equal temperature and humidity."""
    base = silver.select("device_id", "timestamp", "event_id", "temperature", "humidity")
    prev = previous_values(base, ["device_id"], ["timestamp", "event_id"], ["temperature", "humidity"])
    starts = ~F.coalesce(
        (F.col("temperature") == F.col("prev_temperature")) & (F.col("humidity") == F.col("prev_humidity")),
        F.lit(False),
    )
    marked = prev.withColumn("start", F.when(starts, F.struct("timestamp", "event_id")))
    runs = carry_forward(marked, ["device_id"], ["timestamp", "event_id"], ["start"])
    return (
        runs.groupBy("device_id", "start")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("ended_at"),
             F.min("temperature").alias("temperature"), F.min("humidity").alias("humidity"))
        .where(F.col("readings") >= min_readings)
        .select("device_id", F.col("start.event_id").alias("first_event_id"),
                F.col("start.timestamp").alias("started_at"), "ended_at", "readings", "temperature", "humidity")
    )


def rolling_temperature(silver: DataFrame, seconds: int = 900) -> DataFrame:
    base = silver.select("event_id", "device_id", "timestamp", "temperature")
    return rolling_window(base, "device_id", "timestamp", seconds, {
        "rolling_count": F.count(F.lit(1)), "rolling_avg_15m": F.avg("temperature"),
    })


def gap_fill_minutes(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Each device on a whole-minute grid from its first to its last reading's minute,
    values carried forward from the latest reading before each minute's end.

    The grid is generated one device-day at a time, so a long-lived device never turns
    into one huge exploded row.
    """
    extra = list(extra)
    minute = F.date_trunc("minute", F.col("timestamp"))
    last_in_minute = readings.groupBy("device_id", minute.alias("minute")).agg(
        F.max(F.struct("timestamp", "event_id", "temperature", "humidity", "co2", *extra)).alias("r")
    )
    span = last_in_minute.groupBy("device_id").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    days = span.select(
        "device_id", "first", "last",
        F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp")
    grid = days.select(
        "device_id",
        F.explode(F.sequence(
            F.greatest(F.col("first"), day_start),
            F.least(F.col("last"), day_start + F.expr("INTERVAL 1439 MINUTES")),
            F.expr("INTERVAL 1 MINUTE"),
        )).alias("minute"),
    )
    joined = grid.join(last_in_minute, ["device_id", "minute"], "left").withColumn("filled", F.col("r").isNull())
    carried = carry_forward(joined, ["device_id"], ["minute"], ["r"], bucket_of="minute")
    return carried.select(
        "device_id", "minute", F.col("r.temperature").alias("temperature"), F.col("r.humidity").alias("humidity"),
        F.col("r.co2").alias("co2"), "filled", *[F.col(f"r.{c}").alias(c) for c in extra],
    )


def co2_exposure_minutes(gridded: DataFrame, threshold: int = 1000) -> DataFrame:
    """Grid minutes above ``threshold`` ppm per room and UTC day (``gridded`` carries room_code)."""
    agg = gridded.groupBy("room_code", F.to_date("minute").alias("date")).agg(
        F.count(F.lit(1)).alias("device_minutes"),
        F.count_if(F.col("co2") > threshold).alias("high_minutes"),
    )
    return agg.withColumn("high_share", F.col("high_minutes") / F.col("device_minutes"))
